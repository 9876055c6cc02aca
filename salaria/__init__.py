"""salaria: Spark jobs for compensation, payroll and nested-document data.

The package is organised by layer:

* ``sources``   -- reading tables with declared schemas, validation and quarantine,
                   JSON document parsing.
* ``functions`` -- column expressions whose semantics differ from Spark's built-ins
                   (calendar arithmetic with month-end rules, half-up money rounding,
                   money formatting, seeded hashing, numeric integration).
* ``operators`` -- reusable DataFrame operators (skew-safe ordered positions, ids,
                   lookups, required-rows checks, seeded picks, sinks).
* ``plans``     -- the business jobs: salary adjustment, payroll settlement,
                   document queries and HR utilities.
* ``streaming`` -- the time-clock totals as a Structured Streaming job.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
