"""NumPy and Arrow kernels that tasks apply to one bounded chunk of data at a time."""
