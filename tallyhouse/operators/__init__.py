"""Generic DataFrame transformations, independent of the evaluation domain."""
