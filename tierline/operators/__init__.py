"""Generic DataFrame and table operations, independent of any particular feed."""
