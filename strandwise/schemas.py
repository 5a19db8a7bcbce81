"""Schema definitions for all tables and files. Coordinates are 0-based and half-open."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
INT = IntegerType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
MATRIX = ArrayType(ArrayType(DOUBLE))


def struct(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


GENOME = struct(chrom=STRING, chunk_start=LONG, seq=STRING)
LINES = struct(file_path=STRING, line_no=LONG, line_text=STRING)
MEME_FILES = struct(db_path=STRING, file_text=STRING)
MOTIFS = struct(
    db_path=STRING,
    motif_no=LONG,
    motif_id=STRING,
    motif_alt_id=STRING,
    nsites=DOUBLE,
    probs=MATRIX,
)
COMPARISONS = struct(
    comparison=STRING,
    grp=STRING,
    group_label=STRING,
    file_path=STRING,
    upstream=LONG,
    dnstream=LONG,
)
BED6 = struct(
    chrom=STRING,
    region_start=LONG,
    region_end=LONG,
    region_id=STRING,
    region_score=DOUBLE,
    region_strand=STRING,
)
HITS = struct(
    motif_chrom=STRING,
    motif_start=LONG,
    motif_end=LONG,
    motif_id=STRING,
    motif_logpval=DOUBLE,
    motif_strand=STRING,
    motif_alt_id=STRING,
    match_sequence=STRING,
)
# Raw scan output. Unlike the other schemas, its coordinates are 1-based and inclusive.
MATCHES = struct(
    motif_id=STRING,
    motif_alt_id=STRING,
    chrom=STRING,
    first_base=LONG,
    last_base=LONG,
    strand=STRING,
    total_score=INT,
    pvalue=DOUBLE,
    match_sequence=STRING,
)
ENRICHMENT_FILE = struct(
    motif_id=STRING,
    motif_alt_id=STRING,
    log10_fdr=DOUBLE,
    log2_odds_ratio=DOUBLE,
    conf_low=DOUBLE,
    conf_high=DOUBLE,
    condition_withmotif=LONG,
    condition_nomotif=LONG,
    condition_fraction=DOUBLE,
    control_withmotif=LONG,
    control_nomotif=LONG,
    control_fraction=DOUBLE,
)
ENRICHMENT = struct(struct(comparison=STRING), ENRICHMENT_FILE, motif_rank=LONG)
REGIONS = struct(struct(file_path=STRING), BED6)
REGION_UPDATES = struct(
    struct(update_id=LONG, updated_at=TIMESTAMP, removed=BOOLEAN), REGIONS
)
STORED_HITS = struct(HITS, scan_id=LONG, written_at=TIMESTAMP)
REGION_HITS_FILE = struct(BED6, HITS)
REGION_HITS = struct(struct(comparison=STRING, grp=STRING), REGION_HITS_FILE)
ARCHIVED_REGION_HITS = struct(
    struct(comparison=STRING, grp=STRING, group_label=STRING), REGION_HITS_FILE
)

# Key columns for a group of regions, a region within its group, a motif and a hit.
GROUP_KEY = ("comparison", "grp")
REGION_KEY = ("chrom", "region_start", "region_end", "region_strand")
MOTIF = ("motif_id", "motif_alt_id")
HIT_LOCATION = ("motif_chrom", "motif_start", "motif_end")
HIT_KEY = (*HIT_LOCATION, "motif_id", "motif_strand")
# Groups with the same file and extension distances have identical regions, so they share this key.
REGION_SET_KEY = ("region_set",)
# Valid values of the grp column, and the cells of their 2x2 contingency table in row-major order.
GROUP_NAMES = ("condition", "control")
CONTINGENCY_COLUMNS = (
    "condition_withmotif",
    "condition_nomotif",
    "control_withmotif",
    "control_nomotif",
)
