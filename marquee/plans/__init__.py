"""The job's plans: bronze, silver, gold, history, reports and audits.

Functions named after a table take DataFrames and return a DataFrame. The
``build_*`` functions take a session and the folder of landed tables and run
the whole chain from the landed inputs.
"""
