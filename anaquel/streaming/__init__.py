"""Tables maintained by Structured Streaming, with the same results as their batch versions.

Late and duplicate rows must always be handled, so watermarks are used only where they cannot affect
results. Elsewhere state is unbounded, and is stored in RocksDB rather than on the heap.
"""
