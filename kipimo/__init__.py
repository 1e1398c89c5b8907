"""kipimo: Spark jobs for mobile-money and financial-inclusion indicator data.

The package cleans raw regulator returns and survey sheets, models them as a
star schema, validates and loads the warehouse, and answers reporting
questions (growth, seasonality, coverage, exclusion, correlation) as lazy
Spark DataFrames.

Layout:
    functions   scalar Column expressions (rounding, rates, tiers, labels)
    operators   generic DataFrame -> DataFrame operators (cleaning, joins,
                ordered series, statistics, data-quality checks)
    sources     raw-table readers, CSV and workbook ingest, warehouse sink
    plans       the domain jobs: cleaning, star schema, reports, checks, loads
    streaming   Structured Streaming versions of the returns upsert and totals
"""

__version__ = "0.1.0"
