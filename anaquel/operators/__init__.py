"""Retail business logic, implemented as DataFrame transformations.

Unless documented otherwise, inputs are Silver tables (no duplicate rows, no null strings)
and ``sales`` is the sales fact table, which adds the net value ``vr_venta_neto``.
"""
