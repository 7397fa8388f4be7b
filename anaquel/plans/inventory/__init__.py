"""Inventory levels, stockout risk and replenishment."""
