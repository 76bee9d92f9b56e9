"""equimap: district priorities from household, labour, nutrition and field surveys, on Spark.

The package turns raw survey tables into ranked, explainable district tables:
how well women are represented in the data, where modelled need is highest,
where labour-market risk is highest, which districts are most vulnerable
across surveys, and what should be done in each district.

Layout:
  sources    readers and writers of survey tables (Parquet, CSV, Stata, folders)
  functions  column expressions: text cleaning, numeric coercion, formatting
  operators  reusable DataFrame operators: cohorts, geography, weighting,
             scaling, ranking, quantiles, modelling
  plans      the jobs, one module per question
  streaming  incremental upkeep of field data as partner uploads arrive
"""

__version__ = "0.1.0"
