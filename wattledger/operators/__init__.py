"""Generic DataFrame operators, independent of the power plant domain.

Each is designed for skewed data, where one hot key or the duplicates of one row make up a large share
of all rows. Such rows are pre-aggregated before a shuffle or split across tasks after it, and window
functions only run over partitions whose size has already been bounded by aggregation.
"""
