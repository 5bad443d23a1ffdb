"""Table schemas, gene panels and cut points used throughout the analyses."""

from __future__ import annotations

from pyspark.sql import types as T

# Declared column order of each cohort table (the raw expression file carries
# gene first; the stored table puts patient_id first).
GENE_EXPRESSION = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("gene", T.StringType()),
        T.StructField("expression", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
GENE_EXPRESSION_FILE = T.StructType(
    [
        T.StructField("gene", T.StringType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("expression", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
PHENOTYPE = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("age", T.DecimalType(9, 4)),
        T.StructField("gender", T.StringType()),
        T.StructField("cancer_stage", T.StringType()),
    ]
)
SURVIVAL = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("survival_time", T.DoubleType()),
        T.StructField("survival_status", T.IntegerType()),
    ]
)
SURVIVAL_UPDATES = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("survival_time", T.DoubleType()),
        T.StructField("survival_status", T.IntegerType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)
GENE_MAP = T.StructType(
    [
        T.StructField("gene_id", T.StringType()),
        T.StructField("gene_name", T.StringType()),
    ]
)
# The clinics' log of contacts; ids and kinds are typed by hand.
CONTACTS = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("contacted_on", T.DateType()),
        T.StructField("kind", T.StringType()),
    ]
)
# Lines of treatment per person.
TREATMENTS = T.StructType(
    [
        T.StructField("person_id", T.StringType()),
        T.StructField("drug_classes", T.ArrayType(T.StringType())),
        T.StructField("started_on", T.DateType()),
        T.StructField("ended_on", T.DateType()),
        T.StructField("best_response", T.StringType()),
    ]
)

TABLES = {
    "gene_expression": GENE_EXPRESSION,
    "phenotype": PHENOTYPE,
    "survival": SURVIVAL,
    "gene_map": GENE_MAP,
    "survival_updates": SURVIVAL_UPDATES,
    "contacts": CONTACTS,
    "treatments": TREATMENTS,
}

# Grain of one sample's outcome: the three survival columns.
OUTCOME = ["patient_id", "survival_time", "survival_status"]

# Gene panels (exact, case-sensitive symbols).
# Two-marker immune presence panel.
PRESENCE_PANEL = ["CD8A", "IFNG"]
# Five checkpoint markers, in the column order of the checkpoint analyses.
CHECKPOINT_PANEL = ["PDCD1", "CD274", "LAG3", "CD8A", "IFNG"]
# Three signature gene sets: activation, checkpoint suppression, exhaustion.
ACTIVATION_SET = ["CD8A", "GZMB", "IFNG", "PRF1"]
SUPPRESSION_SET = ["PDCD1", "CD274", "CTLA4", "LAG3", "TIGIT"]
EXHAUSTION_SET = ["TOX", "EOMES", "HAVCR2"]
SIGNATURE_SETS = {
    "immune_activation_strength": ACTIVATION_SET,
    "immune_checkpoint_suppression_strength": SUPPRESSION_SET,
    "immune_exhaustion_pressure": EXHAUSTION_SET,
}
# The twelve signature genes in the column order of the wide marker matrix.
SIGNATURE_GENES = [
    "CD8A", "IFNG", "GZMB", "PRF1", "PDCD1", "CD274",
    "CTLA4", "LAG3", "TIGIT", "TOX", "EOMES", "HAVCR2",
]

# Survival band cut points in days: below LOW is low, LOW..HIGH inclusive is mid.
SURVIVAL_LOW_DAYS = 1825
SURVIVAL_HIGH_DAYS = 3650

# Characters of a sample id that name the person.
PERSON_PREFIX_LENGTH = 12

# Largest number of gene ids turned into a scan-level IN filter.
MAX_PUSHDOWN_IDS = 200

# The reference sample that every delivery batch measures again.
REFERENCE_SAMPLE = "P-QC-0000000-01A"
# What an unexpressed gene reads: log2(0 + 0.001), rounded.
UNEXPRESSED = -9.9658
# Sample ids have this length; the suffix tells tumour from normal tissue, preferred first.
SAMPLE_ID_LENGTH = 16
TUMOUR_SUFFIXES = ["-01A", "-01B"]
NORMAL_SUFFIX = "-11A"
# What a well-formed sample id looks like, and a sample id to read its signs from: 0 is any digit, A any capital.
PROPER_SAMPLE_ID = r"\AP-[A-Z]{2}-[0-9]{7}-[0-9]{2}[A-Z]\z"
SAMPLE_ID_SHAPE = "P-AA-0000000-00A"
# The last day that the contact log covers.
DATA_CUT_OFF = "2025-01-06"
