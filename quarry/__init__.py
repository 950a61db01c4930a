"""quarry: data-quality profiling, cleaning and integration jobs on Spark DataFrames.

The library turns raw, text-typed exports of a learner-application platform
(users, education profiles, applications, opportunities, cohorts, advertising
results and a profile change feed) into a validated master table and the
reports built on it.  Work is expressed with the DataFrame API so Catalyst
can prune, push down and plan it; Python only composes plans.

Layout:
    functions/   column expressions (title case, day-first dates, epochs, UUIDs, rules)
    operators/   generic DataFrame operators (checks, cleaning, profiling, joins, sketches)
    sources/     raw readers, CSV import/export, versioned table store, lookup layout
    plans/       the jobs: cleaning, master build, audits, validation, reports
    streaming/   Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
