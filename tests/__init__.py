"""Library test suite. Sample tables are read from the folder given by `TEST_DATA_DIR`."""
