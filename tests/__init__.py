"""Tests of vacancylake. `TEST_DATA_DIR` names the folder that holds the sample data sets."""
