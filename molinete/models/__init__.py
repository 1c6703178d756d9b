"""Models fitted to the daily passenger counts of all lines.

The number of lines is unbounded, so per-line data stays distributed. Only aggregates with one row
per calendar day or per cluster are collected to the driver for solving.
"""
