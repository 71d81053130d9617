"""Cohort dimensions of the clinical reports.

The labels are the reports' published output values (Spanish, accents
included) and must be reproduced exactly.  In every dimension the first
matching branch wins and the last branch also catches NULL and unknown codes.
"""

from __future__ import annotations

from .expressions import binary_label_sql, category_rank_sql, decode_sql, q, sql_string

# Diagnosis: num = 0 is healthy, anything else (NULL included) is ill.
HEALTHY = "Sin enfermedad"
ILL = "Con enfermedad"

# Sex: code 1 is male, anything else (0, 9, NULL) is labelled female.
MALE = "Hombre"
FEMALE = "Mujer"

# Chest-pain type codes 1-3; anything else is asymptomatic.
CHEST_PAIN_LABELS = {
    1.0: "Angina típica",
    2.0: "Angina atípica",
    3.0: "Dolor no anginoso",
}
CHEST_PAIN_DEFAULT = "Asintomático"

# Age bands: below 45, 45 to 59 inclusive, else 60 and over.
AGE_BANDS = ["<45", "45-59", "60+"]

# Cholesterol bands by exclusive upper bounds 200 and 240.
CHOLESTEROL_BANDS = [(200.0, "Normal"), (240.0, "Límite")]
CHOLESTEROL_TOP = "Alto"

# Resting blood-pressure bands by exclusive upper bounds 120 and 140.
PRESSURE_BANDS = [(120.0, "Normal"), (140.0, "Elevada")]
PRESSURE_TOP = "Hipertensión"

ILL_PREDICATE = f"{q('num')} > 0"


def diagnosis_sql(col: str = "num") -> str:
    return binary_label_sql(f"{q(col)} = 0", HEALTHY, ILL)


def sex_label_sql(col: str = "sex") -> str:
    return binary_label_sql(f"{q(col)} = 1", MALE, FEMALE)


def chest_pain_label_sql(col: str = "cp") -> str:
    return decode_sql(col, CHEST_PAIN_LABELS, CHEST_PAIN_DEFAULT)


def age_band_sql(col: str = "age") -> str:
    c = q(col)
    return (
        f"CASE WHEN {c} < 45 THEN {sql_string(AGE_BANDS[0])} "
        f"WHEN {c} BETWEEN 45 AND 59 THEN {sql_string(AGE_BANDS[1])} "
        f"ELSE {sql_string(AGE_BANDS[2])} END"
    )


def cholesterol_band_sql(col: str = "chol") -> str:
    from .expressions import threshold_band_sql

    return threshold_band_sql(col, CHOLESTEROL_BANDS, CHOLESTEROL_TOP)


def pressure_band_sql(col: str = "trestbps") -> str:
    from .expressions import threshold_band_sql

    return threshold_band_sql(col, PRESSURE_BANDS, PRESSURE_TOP)


def age_band_order_sql(expr: str) -> str:
    return category_rank_sql(expr, AGE_BANDS)


def cholesterol_order_sql(expr: str) -> str:
    return category_rank_sql(expr, [b for _, b in CHOLESTEROL_BANDS] + [CHOLESTEROL_TOP])


def pressure_order_sql(expr: str) -> str:
    return category_rank_sql(expr, [b for _, b in PRESSURE_BANDS] + [PRESSURE_TOP])
