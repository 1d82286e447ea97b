"""The monitor's transformations and queries, with one package per subject area.

In each package, the modules transform DataFrames, ``queries`` binds them to an input folder, and
each ``.sql`` file is a plain SQL reference implementation that the tests compare a result against.
"""
