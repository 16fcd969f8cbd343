"""Classification rules: vocabularies, bins, alert levels and dose flags.

The literal values below are the ones the published tables use; they are kept
together here so every query classifies the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Case status values counted as cases (compared trimmed, ignoring case).
CONFIRMED, PROBABLE = "confirmed", "probable"
# Outcome text that marks a death.
DIED = "Patient died"

# Vaccine products: two mRNA two-dose series and one single-dose vector vaccine.
PFR = "COVID-19 mRNA (PFR)"
MOD = "COVID-19 mRNA (MOD)"
JSN = "COVID-19 Vector-NR (JSN)"
MRNA_PRODUCTS = (PFR, MOD)
PRODUCTS = (PFR, MOD, JSN)

# Race/ethnicity values with their own reporting group.
WHITE_NH = "White - Non Hispanic"
HISPANIC = "Hispanic, All Races"
UNKNOWN = "Unknown"

# Census dimensions used as denominators.
DIM_TOTAL, DIM_AGE_GROUP, DIM_AGE_DECADE = "total", "age_group", "age_decade"
DIM_RACE, DIM_SEX, DIM_ZIP = "race_ethnicity", "sex", "zip_code_18_plus"
# Vaccine age group excluded from the eligible population.
INELIGIBLE_AGE_GROUP = "0-11"

# Ten-year age groups 0-9 ... 70-79 and 80+.
AGE_DECADES = ["0-9", "10-19", "20-29", "30-39", "40-49", "50-59", "60-69", "70-79", "80+"]
# Vaccine age groups.
VACCINE_AGE_GROUPS = ["0-11", "12-15", "16-19", "20-29", "30-39", "40-49",
                      "50-59", "60-69", "70-79", "80+"]
VACCINE_AGE_EDGES = [0, 12, 16, 20, 30, 40, 50, 60, 70, 80]

# Alert levels, from least to most severe.
LEVEL_GREEN = "Level Green: Little to No Threat"
LEVEL_BLUE = "Level Blue: Caution"
LEVEL_YELLOW = "Level Yellow: Concern"
LEVEL_ORANGE = "Level Orange: High Risk"
LEVEL_RED = "Level Red: Severe Risk"
TESTING_OK = "Excellent: Above Minimum Threshold"
TESTING_LOW = "Concern: Below Minimum Threshold"

# Trend labels of a current-versus-baseline comparison.
TREND_NONE, TREND_UP, TREND_DOWN, TREND_FLAT = "None", "Increasing", "Decreasing", "No Change"


def bin_by(col, edges: list[int], labels: list[str]) -> Column:
    """Label of the half-open bin ``[edges[i], edges[i+1])``; the last is open.

    Values below the first edge and nulls get null.
    """
    c = _c(col)
    out = None
    # the highest edge is tested first, so each value lands in its own bin
    for lo, label in reversed(list(zip(edges, labels))):
        out = F.when(c >= lo, F.lit(label)) if out is None else out.when(c >= lo, F.lit(label))
    return out


def age_decade(col) -> Column:
    """0-9 ... 70-79, 80+ (80 and above, sentinels included); null stays null."""
    return bin_by(col, list(range(0, 90, 10)), AGE_DECADES)


def vaccine_age_group(col) -> Column:
    """0-11, 12-15, 16-19, 20-29 ... 70-79, 80+; null stays null."""
    return bin_by(col, VACCINE_AGE_EDGES, VACCINE_AGE_GROUPS)


def race_group4(col) -> Column:
    """White, Hispanic/Latinx, Unknown (value 'Unknown' or null), Other."""
    c = _c(col)
    return (F.when(c.isNull() | (c == UNKNOWN), F.lit("Unknown"))
            .when(c == WHITE_NH, F.lit("White"))
            .when(c == HISPANIC, F.lit("Hispanic/Latinx"))
            .otherwise(F.lit("Other")))


def race_group3(col) -> Column:
    """Hispanic, White, Other; null and 'Unknown' have no group."""
    c = _c(col)
    return (F.when(c.isNull() | (c == UNKNOWN), F.lit(None).cast("string"))
            .when(c == HISPANIC, F.lit("Hispanic"))
            .when(c == WHITE_NH, F.lit("White"))
            .otherwise(F.lit("Other")))


def dose_flags(code="vaccination_code", dose="dosage_num") -> dict[str, Column]:
    """Product-by-dose indicators p1, p2, m1, m2, j1 as booleans."""
    c, d = _c(code), _c(dose)
    return {
        "p1": (c == PFR) & (d == 1), "p2": (c == PFR) & (d == 2),
        "m1": (c == MOD) & (d == 1), "m2": (c == MOD) & (d == 2),
        "j1": (c == JSN) & (d == 1),
    }


def completes_series(code="vaccination_code", dose="dosage_num") -> Column:
    """Dose 2 of an mRNA product, or dose 1 of the single-dose product."""
    c, d = _c(code), _c(dose)
    return (c.isin(*MRNA_PRODUCTS) & (d == 2)) | ((c == JSN) & (d == 1))


def classify(col, rules: list[tuple[str, float, str]], default: str | None = None) -> Column:
    """First matching rule wins; a rule is ``(op, threshold, label)``.

    ``op`` is one of ``<``, ``<=``, ``>``, ``>=``; null input gives null.
    """
    c = _c(col)
    ops = {"<": c.__lt__, "<=": c.__le__, ">": c.__gt__, ">=": c.__ge__}
    out = None
    for op, threshold, label in rules:
        cond = ops[op](F.lit(threshold))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    if default is not None:
        out = out.otherwise(F.lit(default))
    return F.when(c.isNotNull(), out)


# Alert rules per indicator, listed so that the first match wins.
INCIDENCE_RULES = [("<=", 100, LEVEL_GREEN), ("<=", 250, LEVEL_BLUE),
                   ("<=", 500, LEVEL_YELLOW), (">", 500, LEVEL_ORANGE)]
POSITIVITY_RULES = [("<=", 5, LEVEL_BLUE), ("<=", 7.5, LEVEL_YELLOW),
                    ("<", 10, LEVEL_ORANGE), (">=", 10, LEVEL_RED)]
OCCUPANCY_RULES = [(">=", 80, LEVEL_RED), ("<", 80, LEVEL_BLUE)]
TESTING_RULES = [(">", 0.75, TESTING_OK), ("<=", 0.75, TESTING_LOW)]
COVERAGE_RULES = [("<", 60, LEVEL_YELLOW), ("<", 70, LEVEL_BLUE), (">=", 70, LEVEL_GREEN)]


def trend(current, baseline) -> Column:
    """None when both are 0, else Increasing / Decreasing / No Change."""
    c, b = _c(current), _c(baseline)
    return (F.when((c == 0) & (b == 0), F.lit(TREND_NONE))
            .when(c > b, F.lit(TREND_UP))
            .when(c < b, F.lit(TREND_DOWN))
            .otherwise(F.lit(TREND_FLAT)))
