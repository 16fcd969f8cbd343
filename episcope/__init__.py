"""episcope: Spark-native surveillance analytics.

Turns line-level case, laboratory, immunization, hospital-census and outbreak
feeds into the daily indicator tables a public-health team publishes: gap-free
daily counts, trailing and forward seven-day rates, positivity, cumulative
vaccine coverage, alert levels, period comparisons and bilingual labels.

Layout:
  sources/    declared schemas, feed readers, versioned table and CSV sinks
  functions/  column expressions (date parsing, key normalisation, rounding,
              classification rules, Student-t tail probabilities)
  operators/  DataFrame -> DataFrame building blocks (keep-first dedup, date
              spine, rolling/cumulative windows, gap filling, dose ladder,
              bounded lookups, period statistics)
  plans/      the indicator queries, composed from operators
  streaming/  Structured Streaming versions of the incremental counts
"""

__version__ = "0.1.0"
