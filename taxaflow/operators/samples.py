"""Current sample versions, classification and sample-level views.

The registry holds every delivered version of a sample.  The current
version of an accession is the one with the highest arrival ``seq``
(copies share a seq, so ties do not matter); update timestamps are not
trusted because late rows carry earlier times.  Only current versions with
status 200 are readable.

Derived columns are computed *before* the per-accession reduction so that
the shuffle carries a few strings per version instead of the whole
attribute map.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxaflow import schemas as S
from taxaflow.functions import attributes as A


def role_of(checklist: Column, symbiont_flag: Column) -> Column:
    """Route a sample by its first checklist and first ``symbiont`` text.

    Matching is exact: case and spaces count, and only 'Y' marks a symbiont.
    """
    return (F.when(checklist.isin(*S.SPECIMEN_CHECKLISTS),
                   F.when(symbiont_flag == F.lit("Y"), F.lit(S.SYMBIONT))
                   .otherwise(F.lit(S.SPECIMEN)))
            .when(checklist.isin(*S.METAGENOME_CHECKLISTS), F.lit(S.METAGENOME))
            .otherwise(F.lit(S.ERROR)))


def sample_fields() -> dict[str, Column]:
    """Named per-version expressions that jobs can ask for."""
    checklist = A.first_text(S.CHECKLIST_KEY)
    symbiont_flag = A.first_text(S.SYMBIONT_KEY)
    return {
        "taxId": F.col("taxId"),
        "updated_at": F.col("updated_at"),
        "characteristics": F.col("characteristics"),
        "relationships": F.col("relationships"),
        "checklist": checklist,
        "symbiont_flag": symbiont_flag,
        "role": role_of(checklist, symbiont_flag),
        "symbiont_of": A.first_text(S.SYMBIONT_OF_KEY),
        "derived_from": A.first_text(S.DERIVED_FROM_KEY),
        # The parent a harvest backfills: the first 'sample derived from'
        # value when that attribute is present, else the first 'sample
        # symbiont of' value.
        "parent_link": F.when(A.values_of(S.DERIVED_FROM_KEY).isNotNull(), A.first_text(S.DERIVED_FROM_KEY))
        .otherwise(A.first_text(S.SYMBIONT_OF_KEY)),
        "organism": A.fold(S.ORGANISM_KEY),
        "organism_ontology": A.fold_first_terms_of(A.values_of(S.ORGANISM_KEY)),
        "sex": A.fold(S.SEX_KEY),
        "organism_part": A.fold(S.ORGANISM_PART_KEY),
        "tolid": A.fold(S.TOLID_KEY),
        "lat": A.fold(S.LATITUDE_KEY),
        "lon": A.fold(S.LONGITUDE_KEY),
        "locality": A.fold(S.LOCALITY_KEY),
        "first_lat": A.first_text(S.LATITUDE_KEY),
        "first_lon": A.first_text(S.LONGITUDE_KEY),
        "first_locality": A.first_text(S.LOCALITY_KEY),
        "first_project": A.first_text(S.PROJECT_NAME_KEY),
        "project_names": A.all_texts(S.PROJECT_NAME_KEY),
    }


def current_samples(biosamples: DataFrame, fields: list[str] | tuple[str, ...] = (),
                    extra: Mapping[str, Column] | None = None,
                    readable_only: bool = True) -> DataFrame:
    """One row per accession from its highest-seq version.

    Columns: ``accession``, ``seq``, ``status`` plus the requested named
    fields (see :func:`sample_fields`) and any ``extra`` expressions.  With
    ``readable_only`` (default) only accessions whose current version has
    status 200 are kept; an older readable version does not count.
    """
    known = sample_fields()
    exprs = {name: known[name] for name in fields}
    exprs.update(extra or {})
    slim = biosamples.select(
        "accession", "seq", "status", *[e.alias(n) for n, e in exprs.items()])
    carried = ["seq", "status", *exprs]
    current = (slim.groupBy("accession")
               .agg(F.max_by(F.struct(*carried), F.col("seq")).alias("v"))
               .select("accession", *[F.col("v").getField(c).alias(c) for c in carried]))
    if readable_only:
        current = current.filter(F.col("status") == 200)
    return current


def specimens_only(samples: DataFrame, with_taxon: bool = True) -> DataFrame:
    """Specimen rows (needs a ``role`` column); optionally only with a taxId."""
    out = samples.filter(F.col("role") == S.SPECIMEN)
    if with_taxon:
        out = out.filter(F.col("taxId").isNotNull())
    return out


def checklist_error_value(checklist: Column) -> Column:
    """The checklist shown in the checklist error table."""
    return F.coalesce(checklist, F.lit(S.CHECKLIST_NOT_FOUND))


def tracking_status(n_runs: Column, n_assemblies: Column) -> Column:
    """Sample submission status: runs first, then assemblies."""
    return (F.when(F.coalesce(n_runs, F.lit(0)) > 0, F.lit(S.STATUS_RAW_DATA))
            .when(F.coalesce(n_assemblies, F.lit(0)) > 0, F.lit(S.STATUS_ASSEMBLIES))
            .otherwise(F.lit(S.STATUS_BIOSAMPLES)))


def species_status(annotated: Column, has_assemblies: Column, has_runs: Column) -> Column:
    """Species progress status: annotation, then assemblies, then runs."""
    return (F.when(F.coalesce(annotated, F.lit(False)), F.lit(S.STATUS_ANNOTATION_COMPLETE))
            .when(F.coalesce(has_assemblies, F.lit(False)), F.lit(S.STATUS_ASSEMBLIES))
            .when(F.coalesce(has_runs, F.lit(False)), F.lit(S.STATUS_RAW_DATA))
            .otherwise(F.lit(S.STATUS_BIOSAMPLES)))


def representative(specimens: DataFrame, *columns: str) -> DataFrame:
    """Per taxId, the named columns of its smallest-accession specimen."""
    picked = F.min(F.struct("accession", *columns)).alias("rep")
    return (specimens.groupBy(F.col("taxId").alias("tax_id")).agg(picked)
            .select("tax_id", *[F.col("rep").getField(c).alias(c) for c in columns]))
