"""Storage and I/O: the store, flat input readers, exports and scratch space."""
