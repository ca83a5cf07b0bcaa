"""Column expressions shared by all layers. None of them runs Python on the executors."""
