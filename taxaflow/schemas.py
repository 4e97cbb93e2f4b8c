"""Constants and declared schemas shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Checklists that identify specimens (and symbionts) and metagenomes.
SPECIMEN_CHECKLIST = "ERC000053"
SPECIMEN_CHECKLISTS = (SPECIMEN_CHECKLIST,)
METAGENOME_CHECKLISTS = ("ERC000013", "ERC000047")
KNOWN_CHECKLISTS = SPECIMEN_CHECKLISTS + METAGENOME_CHECKLISTS

# Attribute names read from the sample attribute bag.
CHECKLIST_KEY = "ENA-CHECKLIST"
SYMBIONT_KEY = "symbiont"
SYMBIONT_OF_KEY = "sample symbiont of"
DERIVED_FROM_KEY = "sample derived from"
PROJECT_NAME_KEY = "project name"
ORGANISM_KEY = "organism"
SEX_KEY = "sex"
ORGANISM_PART_KEY = "organism part"
TOLID_KEY = "tolid"
LATITUDE_KEY = "geographic location (latitude)"
LONGITUDE_KEY = "geographic location (longitude)"
LOCALITY_KEY = "geographic location (region and locality)"

# Role names.
SPECIMEN = "specimen"
SYMBIONT = "symbiont"
METAGENOME = "metagenome"
ERROR = "error"

# Status texts shown to portal users.
STATUS_BIOSAMPLES = "Submitted to BioSamples"
STATUS_RAW_DATA = "Raw Data - Submitted"
STATUS_ASSEMBLIES = "Assemblies - Submitted"
STATUS_ANNOTATION_COMPLETE = "Annotation Complete"
STATUS_SYMBIONT_ASSEMBLIES = "Assemblies Submitted"
DONE = "Done"
WAITING = "Waiting"
CHECKLIST_NOT_FOUND = "Wasn't found"
NOT_SPECIFIED = "Not specified"
OTHER = "Other"

# Error messages of the quarantine tables.
MISSING_SYMBIONT_LINK = "missing 'sample symbiont of' field for symbiont sample"
MISSING_DERIVED_LINK = "missing 'sample derived from' field for metagenome sample"
HOST_NOT_FOUND = "host sample not found"
HOST_TOO_DEEP = "host chain exceeds max depth"
HOST_WITHOUT_SPECIMEN = "host taxon has no specimen"

# Maximum number of sample lookups when walking 'sample derived from' links.
MAX_HOST_LOOKUPS = 32

# Run lookups return at most this many runs per sample.
RUN_LOOKUP_CAP = 1000

# Project tags whose samples are seeded by their 'project name' attribute.
SEEDED_PROJECT_TAGS = ("ASG", "DTOL", "ERGA")

# The 15 attribute keys kept from GTF-style annotation lines, in table order.
ANNOTATION_KEYS = (
    "gene_id", "gene_version", "gene_source", "gene_biotype",
    "transcript_id", "transcript_version", "transcript_source", "transcript_biotype",
    "tag", "exon_number", "exon_id", "exon_version",
    "protein_id", "protein_version", "gene_name",
)

# Taxonomic ranks of the species record, in the order the record lists them.
TAXONOMY_RANKS = (
    "kingdom", "phylum", "class", "order", "family", "genus", "species",
    "cohort", "forma", "infraclass", "infraorder", "parvorder", "section",
    "series", "species_group", "species_subgroup", "subclass", "subcohort",
    "subfamily", "subgenus", "subkingdom", "suborder", "subphylum",
    "subsection", "subspecies", "subtribe", "superclass", "superfamily",
    "superkingdom", "superorder", "superphylum", "tribe", "varietas",
)

# The seven main ranks of the phylogenetic tree, top down.
TREE_RANKS = ("kingdom", "phylum", "class", "order", "family", "genus", "species")

# Archive run report fields, in report order.
RUN_FIELDS = (
    "study_accession", "secondary_study_accession", "sample_accession",
    "secondary_sample_accession", "experiment_accession", "run_accession",
    "submission_accession", "tax_id", "scientific_name", "instrument_platform",
    "instrument_model", "library_name", "nominal_length", "library_layout",
    "library_strategy", "library_source", "library_selection", "read_count",
    "base_count", "center_name", "first_public", "last_updated",
    "experiment_title", "study_title", "study_alias", "experiment_alias",
    "run_alias", "fastq_bytes", "fastq_md5", "fastq_ftp", "fastq_aspera",
    "fastq_galaxy", "submitted_bytes", "submitted_md5", "submitted_ftp",
    "submitted_aspera", "submitted_galaxy", "submitted_format",
    "library_construction_protocol", "sra_bytes", "sra_md5", "sra_ftp",
    "sra_aspera", "sra_galaxy", "sample_alias", "broker_name", "sample_title",
    "nominal_sdev", "first_created",
)
ASSEMBLY_FIELDS = (
    "accession", "assembly_name", "description", "study_accession",
    "sample_accession", "last_updated", "version",
)
ANALYSIS_FIELDS = (
    "study_accession", "sample_accession", "analysis_accession", "analysis_type",
    "submitted_ftp", "assembly_type", "scientific_name",
)


def _strings(names) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


RUN_TYPE = _strings(RUN_FIELDS)
ASSEMBLY_TYPE = _strings(ASSEMBLY_FIELDS)
ANALYSIS_TYPE = _strings(ANALYSIS_FIELDS)

ATTRIBUTE_VALUE_TYPE = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("ontologyTerms", T.ArrayType(T.StringType())),
])
CHARACTERISTICS_TYPE = T.MapType(T.StringType(), T.ArrayType(ATTRIBUTE_VALUE_TYPE))
RELATIONSHIP_TYPE = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("target", T.StringType()),
])

# A harvested sample record: the sample JSON Lines files of the harvest job
# and the input of the sample rollup.
SAMPLE_RECORD_TYPE = T.StructType([
    T.StructField("accession", T.StringType()),
    T.StructField("taxId", T.LongType()),
    T.StructField("project_name", T.StringType()),
    T.StructField("characteristics", CHARACTERISTICS_TYPE),
    T.StructField("relationships", T.ArrayType(RELATIONSHIP_TYPE)),
    T.StructField("experiments", T.ArrayType(RUN_TYPE)),
    T.StructField("assemblies", T.ArrayType(ASSEMBLY_TYPE)),
    T.StructField("analyses", T.ArrayType(ANALYSIS_TYPE)),
])

ANNOTATION_LINE_TYPE = T.StructType([
    T.StructField("accession", T.StringType()),
    T.StructField("record_type", T.StringType()),
    T.StructField("info", T.StringType()),
])

ANNOTATION_TABLE_TYPE = T.StructType(
    [T.StructField("accession", T.StringType()), T.StructField("record_type", T.StringType())]
    + [T.StructField(k, T.StringType()) for k in ANNOTATION_KEYS]
)

SPECIMEN_CHARACTERISTIC_TYPE = T.StructType([
    T.StructField("field_name", T.StringType()),
    T.StructField("field_value", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("ontology_term", T.StringType()),
])

# The specimen table.  Every column is nullable on disk; the required ones
# are listed separately and checked by a validation step.
SPECIMEN_TABLE_TYPE = T.StructType([
    T.StructField("biosample_id", T.StringType()),
    T.StructField("tracking_status", T.StringType()),
    T.StructField("characteristics", T.ArrayType(SPECIMEN_CHARACTERISTIC_TYPE)),
    T.StructField("relationships", T.ArrayType(RELATIONSHIP_TYPE)),
    T.StructField("experiments", T.ArrayType(RUN_TYPE)),
    T.StructField("assemblies", T.ArrayType(ASSEMBLY_TYPE)),
    T.StructField("analyses", T.ArrayType(ANALYSIS_TYPE)),
])

# Portal species index documents.
ASSEMBLY_REF_LIST = T.ArrayType(T.StructType([T.StructField("accession", T.StringType())]))
PORTAL_SPECIES_TYPE = T.StructType([
    T.StructField("organism", T.StringType()),
    T.StructField("assemblies", ASSEMBLY_REF_LIST),
    T.StructField("metagenomes_assemblies", ASSEMBLY_REF_LIST),
    T.StructField("symbionts_assemblies", ASSEMBLY_REF_LIST),
])
ASSEMBLY_KINDS = ("assemblies", "metagenomes_assemblies", "symbionts_assemblies")


def _field(name: str, dtype: T.DataType, required: bool = False) -> T.StructField:
    return T.StructField(name, dtype, nullable=not required)


def _member_type(with_coordinates: bool) -> T.StructType:
    fields = [_field("biosample_id", T.StringType(), True), _field("organism", T.StringType(), True),
              _field("common_name", T.StringType()), _field("sex", T.StringType()),
              _field("organism_part", T.StringType())]
    if with_coordinates:
        fields += [_field("latitude", T.StringType()), _field("longitude", T.StringType())]
    return T.StructType(fields)


_TREE_NODE = T.StructType([_field("scientific_name", T.StringType()),
                           _field("common_name", T.StringType())])
_WAREHOUSE_ASSEMBLY = T.StructType([_field("accession", T.StringType(), True),
                                    _field("description", T.StringType(), True)])

# The declared warehouse species table.  Non-nullable fields are the
# required ones; files are written with every column nullable and the
# required fields are checked by the quarantine step instead.
WAREHOUSE_SPECIES_TYPE = T.StructType([
    _field("tax_id", T.LongType(), True),
    _field("scientific_name", T.StringType(), True),
    _field("common_name", T.StringType()),
    _field("current_status", T.StringType(), True),
    _field("organisms", T.ArrayType(_member_type(True))),
    _field("specimens", T.ArrayType(_member_type(True))),
    _field("phylogenetic_tree", T.StructType(
        [_field(r, _TREE_NODE, True) for r in TREE_RANKS]), True),
    _field("phylogenetic_tree_scientific_names", T.ArrayType(T.StringType())),
    _field("phylogenetic_tree_common_names", T.ArrayType(T.StringType())),
    _field("symbionts", T.ArrayType(_member_type(False))),
    _field("metagenomes", T.ArrayType(_member_type(False))),
    _field("raw_data", T.ArrayType(RUN_TYPE)),
    _field("assemblies", T.ArrayType(_WAREHOUSE_ASSEMBLY)),
    _field("symbionts_raw_data", T.ArrayType(RUN_TYPE)),
    _field("symbionts_assemblies", T.ArrayType(_WAREHOUSE_ASSEMBLY)),
    _field("metagenomes_raw_data", T.ArrayType(RUN_TYPE)),
    _field("metagenomes_assemblies", T.ArrayType(_WAREHOUSE_ASSEMBLY)),
    _field("symbionts_status", T.StringType(), True),
    _field("metagenomes_status", T.StringType(), True),
])


def required_paths(schema: T.StructType, prefix: str = "") -> list[str]:
    """Dotted paths of the required leaf fields, in schema order.  A path
    crosses arrays of structs (``organisms.organism``)."""
    out: list[str] = []
    for f in schema.fields:
        path = f"{prefix}{f.name}"
        dtype = f.dataType.elementType if isinstance(f.dataType, T.ArrayType) else f.dataType
        if isinstance(dtype, T.StructType):
            out += required_paths(dtype, f"{path}.")
        elif not f.nullable:
            out.append(path)
    return out


def all_nullable(dtype: T.DataType) -> T.DataType:
    """The same type with every field nullable (for writing files)."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, all_nullable(f.dataType), True)
                             for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(all_nullable(dtype.elementType), True)
    if isinstance(dtype, T.MapType):
        return T.MapType(dtype.keyType, all_nullable(dtype.valueType), True)
    return dtype
