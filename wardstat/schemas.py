"""Fixed schemas of the visit, payment and hospital-total tables.

Every source is read with one of these schemas; nothing is inferred.
Money is decimal with two places, totals of money are decimal(28,2), and the
nine indicators are doubles.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_TOTAL = T.DecimalType(28, 2)

VISIT_FIELDS = [
    "recordid",
    "hospitalid",
    "diseaseid",
    "departmentid",
    "doctorid",
    "flag",
    "starttime",
    "endtime",
    "allcost",
    "isrecovery",
]

PAYMENT_FIELDS = ["recordid", "reimbursetime", "recost"]

VISIT = T.StructType(
    [
        T.StructField("recordid", T.StringType()),
        T.StructField("hospitalid", T.StringType()),
        T.StructField("diseaseid", T.StringType()),
        T.StructField("departmentid", T.StringType()),
        T.StructField("doctorid", T.StringType()),
        T.StructField("flag", T.IntegerType()),
        T.StructField("starttime", T.DateType()),
        T.StructField("endtime", T.DateType()),
        T.StructField("allcost", MONEY),
        T.StructField("isrecovery", T.IntegerType()),
    ]
)

VISIT_EXTRACT = T.StructType(VISIT.fields + [T.StructField("batch_date", T.DateType())])

PAYMENT = T.StructType(
    [
        T.StructField("recordid", T.StringType()),
        T.StructField("reimbursetime", T.DateType()),
        T.StructField("recost", MONEY),
    ]
)

PAYMENT_EXTRACT = T.StructType(PAYMENT.fields + [T.StructField("batch_date", T.DateType())])

LINES = T.StructType([T.StructField("line", T.StringType())])

ID_LIST = T.StructType([T.StructField("id", T.StringType())])

# The ten additive measures of a hospital, inpatient (h) then outpatient (o).
MEASURES = [
    "hcount",
    "hcost",
    "hreimburse",
    "hrecovery",
    "hday",
    "ocount",
    "ocost",
    "oreimburse",
    "orecovery",
    "oday",
]

MONEY_MEASURES = {"hcost", "hreimburse", "ocost", "oreimburse"}

TOTALS = T.StructType(
    [T.StructField("hospitalid", T.StringType())]
    + [
        T.StructField(m, MONEY_TOTAL if m in MONEY_MEASURES else T.LongType())
        for m in MEASURES
    ]
)

# Indicator columns in output order; each ratio is (numerator, divisor).
RATIOS = {
    "havgcost": ("hcost", "hcount"),
    "havgreimburse": ("hreimburse", "hcount"),
    "havgreproportion": ("hreimburse", "hcost"),
    "havgday": ("hday", "hcount"),
    "havgfinproportion": ("hrecovery", "hcount"),
    "oavgcost": ("ocost", "ocount"),
    "oavgreimburse": ("oreimburse", "ocount"),
    "oavgreproportion": ("oreimburse", "ocost"),
    "oavgfinproportion": ("orecovery", "ocount"),
}

INDICATOR_COLUMNS = [
    "hcount",
    "havgcost",
    "havgreimburse",
    "havgreproportion",
    "havgday",
    "havgfinproportion",
    "ocount",
    "oavgcost",
    "oavgreimburse",
    "oavgreproportion",
    "oavgfinproportion",
]

INPATIENT = 1
OUTPATIENT = 2
