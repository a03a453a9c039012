"""Generic DataFrame -> DataFrame operators of an incremental warehouse."""
