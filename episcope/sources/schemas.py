"""Declared schemas of the surveillance feeds; readers never infer types."""

from __future__ import annotations

from pyspark.sql.types import (DateType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, T, F8 = StringType(), IntegerType(), LongType(), DateType(), TimestampType(), DoubleType()

CASE_REPORTS = _schema(
    ("profileid", S), ("first_name", S), ("last_name", S), ("date_of_birth", S),
    ("casestatus", S), ("outcome", S), ("county", S), ("reporteddate", D),
    ("deathdate", D), ("gender", S), ("age_at_reported", I),
    ("single_race_ethnicity_with_ciis", S), ("exported_at", T))

LAB_TESTS = _schema(
    ("specimen_id", L), ("first_name", S), ("last_name", S), ("date_of_birth", S),
    ("dateadded", D), ("resultdate", S), ("collectiondate", D), ("county", S),
    ("test_type", S), ("result", S), ("submitter", S), ("sender", S))

LAB_ROLLUP = _schema(
    ("county", S), ("lab_class", S), ("dateadded", D), ("test_type", S),
    ("lab_id", L), ("n_tests", L), ("n_positive", L), ("total_tests", L),
    ("total_confirmed_cases", L))

IMMUNIZATIONS = _schema(
    ("patient_id", S), ("patient_first_name", S), ("patient_last_name", S),
    ("patient_dob", S), ("vaccination_date", S), ("clinic_id", S),
    ("clinic_desc", S), ("clinic_county", S), ("dosage_num", I),
    ("vaccination_code", S), ("gender_code", S), ("age_at_1stvaccination", I),
    ("race_ethnicity", S), ("patient_county", S), ("zip_code", S),
    ("patient_street_number", S), ("patient_street_name", S),
    ("patient_address", S), ("patient_city", S))

HOSPITAL_CENSUS = _schema(
    ("facility_id", L), ("date", S), ("icu", I), ("vent", I), ("incub_24", I),
    ("covid_pac", I), ("covid_pac_trans", I), ("total_beds_occ", I),
    ("licensed_beds", I), ("prop_occ", F8))

OUTBREAKS = _schema(
    ("outbreak_id", L), ("county", S), ("setting_type", S), ("first_case_date", S),
    ("n_cases", I), ("n_deaths", I), ("status", S), ("notes", S))

CENSUS_POPULATION = _schema(
    ("county", S), ("dimension", S), ("category", S), ("population", L),
    ("census_year", I))

SUBMITTER_SOURCES = _schema(
    ("submitter", S), ("source_class", S), ("active_from", D))

LABEL_TRANSLATIONS = _schema(
    ("term", S), ("translation", S), ("context", S), ("language", S))

VARIANT_SEQUENCES = _schema(
    ("specimen_id", L), ("profileid", S), ("county", S), ("collectiondate", D), ("lineage", S))

VARIANT_LINEAGES = _schema(
    ("lineage", S), ("variant", S), ("classification", S))

PERSON_RECORDS = _schema(
    ("record_id", L), ("feed", S), ("event_date", D), ("result", S), ("first_name", S), ("last_name", S),
    ("date_of_birth", S))

FEEDS: dict[str, StructType] = {
    "case_reports": CASE_REPORTS,
    "lab_tests": LAB_TESTS,
    "lab_rollup": LAB_ROLLUP,
    "immunizations": IMMUNIZATIONS,
    "hospital_census": HOSPITAL_CENSUS,
    "outbreaks": OUTBREAKS,
    "census_population": CENSUS_POPULATION,
    "submitter_sources": SUBMITTER_SOURCES,
    "label_translations": LABEL_TRANSLATIONS,
    "variant_sequences": VARIANT_SEQUENCES,
    "variant_lineages": VARIANT_LINEAGES,
    "person_records": PERSON_RECORDS,
}
