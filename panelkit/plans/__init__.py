"""Jobs and analyses for the first-name data, built from the operators.

The jobs are ``ingest``, ``build``, ``export`` and ``publish``, which runs the other three in order.
Each analysis is a function that takes DataFrames and returns a DataFrame.
"""
