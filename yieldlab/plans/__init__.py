"""End-to-end jobs: each reads the tables of a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters with report
defaults. Jobs that change tables also write their output to a fresh folder.
"""
