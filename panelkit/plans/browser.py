"""Publish an export as JSON files for a French-language static site.

A browser cannot list a folder or read JSON Lines, so it starts from ``metadata.json``, the only
file with a stable path. This manifest links to the two summaries and to a page index. Each page
is a single JSON object containing a range of names with the same initial.
"""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.text import normalize_initial
from panelkit.operators.ordering import with_running_totals
from panelkit.plans.export import (
    DECIMALS,
    DIVERSITY,
    GAP,
    MANIFEST,
    document_path,
    read_summary,
)
from panelkit.plans.shards import read_shards
from panelkit.sources.documents import document_json, records_json
from panelkit.sources.filesystem import escape_glob
from panelkit.sources.scratch import eager_checkpoint
from panelkit.sources.store import VersionedFolder

INDEX_NAME = "series"
PAGE_BYTES = 8 * 1024**2

# Maps summary and manifest fields to the site's field names.
SITE_FIELD_MAPPING = {
    "year": "annee",
    "sex": "sexe",
    "n_names": "nombre_prenoms",
    "births": "nombre_naissances",
    "top_ten_share": "part_top_10",
    "names_to_half": "nombre_prenoms_moitie_naissances",
    "effective_names": "nombre_effectif_prenoms",
    "national_births": "nombre_naissances_france",
    "regional_births": "nombre_naissances_regions",
    "gap_share": "part_ecart",
    "generated_at": "genere_le",
    "producer": "producteur",
    "loaded_at": "charge_le",
    "years": "annees",
    "first": "premiere",
    "last": "derniere",
    "rows": "lignes",
    "exported": "series_exportees",
    "shards": "fichiers_series",
    "absent_years": "annees_absentes",
    "shares": "parts",
    "perimeter": "perimetre",
    "run": "dbt",
    "command": "commande",
    "executed_at": "execute_le",
    "elapsed_s": "duree_totale_s",
    "models": "modeles",
    "model": "nom",
    "status": "statut",
    "duration_s": "duree_s",
}

SHARDS_NOTE = (
    f"fichiers.{INDEX_NAME} lists the pages. A name is in the one whose initiale is its first letter, in"
    " upper case without accent, and whose premier and dernier enclose it in code-point order."
    " All paths start from the site's folder."
)


def write_browser_files(
    export: VersionedFolder, site: VersionedFolder, page_bytes: int = PAGE_BYTES
) -> str:
    """Replace ``site`` with the current version of ``export`` and return the stable manifest path.

    The root manifest is a copy of the one in the new version's folder. It is updated last and
    atomically, so clients never see a mix of files from two versions.
    """
    fs = site.files
    export_manifest = export.files.read_text(document_path(export, MANIFEST))
    with site.publish() as staging_dir:
        version = staging_dir.rpartition("/")[2]
        pages_dir = f"{staging_dir}/{INDEX_NAME}"
        _paginate(read_shards(export), page_bytes).write.option(
            "maxRecordsPerFile", 1
        ).text(pages_dir)
        index = _build_page_index(
            site.spark.read.text(escape_glob(pages_dir)), f"{version}/{INDEX_NAME}"
        )
        documents = {INDEX_NAME: (index, ["initiale", "premier"])}
        for summary in (DIVERSITY, GAP):
            records = (
                read_summary(export, summary)
                .drop("item_no")
                .withColumnsRenamed(SITE_FIELD_MAPPING)
            )
            documents[summary.document] = records, [
                SITE_FIELD_MAPPING[name] for name in summary.order
            ]
        for name, (records, sort_columns) in documents.items():
            fs.create_text(
                f"{staging_dir}/{name}.json",
                records_json(records, sort_columns, DECIMALS),
            )
        paths = {name: f"{version}/{name}.json" for name in documents}
        site_manifest = document_json(
            json.loads(export_manifest, object_hook=_to_site_schema)
            | {"fichiers": paths}
        )
        fs.create_text(f"{staging_dir}/{MANIFEST}.json", site_manifest)
    manifest_path = f"{site.root}/{MANIFEST}.json"
    fs.update_text(manifest_path, site_manifest)
    site.remove_own_superseded()
    return manifest_path


def list_browser_files(site: VersionedFolder) -> DataFrame:
    """List each ``file`` with its ``n_bytes`` and its number of names, records or fields."""
    paths = [escape_glob(path) for path in site.parts().values()]
    return site.spark.read.text(paths, wholetext=True).selectExpr(
        "regexp_extract(_metadata.file_path, '(series/)?[^/]+$', 0) AS file",
        "coalesce(json_array_length(value), size(json_object_keys(value))) AS n_entries",
        "_metadata.file_size AS n_bytes",
    )


def _paginate(entries: DataFrame, page_bytes: int) -> DataFrame:
    """Build one JSON object per page, each exceeding ``page_bytes`` by at most its last entry."""
    with_sizes = entries.selectExpr(
        "shard",
        "name",
        "substr(entry, 2, length(entry) - 2) AS member",
        "octet_length(entry) AS size",
    )
    with_offsets = with_running_totals(
        with_sizes, ["shard"], ["name"], {"bytes": F.col("size")}
    )
    page_number = F.expr(f"(running_bytes - size) DIV {page_bytes} AS stretch")
    members_sql = "array_join(sort_array(collect_list((name, member))).member, ',')"
    pages = with_offsets.groupBy("shard", page_number).agg(
        F.expr(f"'{{' || {members_sql} || '}}' AS text")
    )
    return pages.select("text")


def _build_page_index(pages: DataFrame, folder: str) -> DataFrame:
    """Return each page's initial, first and last names, and Spark-generated file path."""
    names = pages.selectExpr("json_object_keys(value) AS names", "_metadata.file_name")
    ranges = names.selectExpr(
        "array_min(names) AS premier",
        "array_max(names) AS dernier",
        f"'{folder}/' || file_name AS fichier",
    )
    return eager_checkpoint(
        ranges.select(normalize_initial("premier").alias("initiale"), "*")
    )


def _to_site_schema(fields: dict) -> dict:
    """Rename an object's fields and flatten notes and test counts to match the site's schema."""
    if "notes" in fields:
        fields |= fields.pop("notes") | {"shards": SHARDS_NOTE}
    fields |= fields.pop("by_status", {})
    return {SITE_FIELD_MAPPING.get(name, name): value for name, value in fields.items()}
