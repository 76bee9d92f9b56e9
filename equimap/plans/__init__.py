"""The jobs: each module answers one question from the survey tables.

Core functions take DataFrames and return DataFrames. Functions ending in
``_at`` take a Spark session and the folder holding the input tables, read
what they need with declared schemas and call the core function.
"""
