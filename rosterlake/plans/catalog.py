"""The warehouse data catalog: its relations, their tests and their lineage."""

from datetime import date

from pyspark.sql import DataFrame

from rosterlake.plans.platform import Platform
from rosterlake.plans.transform import MODEL_DEPENDENCIES
from rosterlake.quality.declared import build_model_tests
from rosterlake.session import create_local_df, run_concurrently
from rosterlake.storage.warehouse import publish

CATALOG_SCHEMA = """
    relation_name string, relation_kind string, row_count bigint, test_count bigint, built_from string,
    columns array<struct<name: string, type: string, description: string, tests: array<string>>>"""

COLUMN_DESCRIPTIONS = {
    "employee_id": "The id that the regional system gave the employee.",
    "employee_sk": "A hash of the id and the email as they were sent.",
    "department_sk": "A hash of the department's cleaned name.",
    "updated_at": "The record's last change, by the clock of its source.",
    "salary": "Yearly gross pay.",
    "salary_vs_target": "Whether the salary reaches the department's planned mean.",
    "years_of_service": "The number of New Years between the hire date and the load.",
    "hired_month": "The first day of the month of the hire date.",
    "headcount": "The number of different active employees.",
    "source_region": "The region in the name of the delivered file.",
    "ingested_at": "When the file arrived.",
    "loaded_at": "The time of the run that wrote the row.",
    "valid_from": "When the version began, inclusive.",
    "valid_to": "When the version ended, exclusive; null while it is open.",
}


def write_catalog(platform: Platform) -> DataFrame:
    """Write metadata for the published models and the audit table to ``catalog``, skipping any that don't exist."""
    tables = {
        "raw": platform.raw,
        "targets": platform.targets,
        **platform.marts,
        "history": platform.history,
    }
    relation_names = {
        model: str(table)
        for model, table in (tables | {"audit": platform.audit}).items()
    }
    relation_names["staging"] = platform.staging_name
    relations = platform.relations()
    all_tests = build_model_tests(date.today())
    model_dfs = {
        model: relations[name]
        for model, name in relation_names.items()
        if name in relations
    }
    entries = []
    for model, row_count in zip(
        model_dfs,
        run_concurrently(platform.spark, [df.count for df in model_dfs.values()]),
    ):
        rules = [test.rule for test in all_tests if test.table == model]
        columns = [
            (
                name,
                data_type,
                COLUMN_DESCRIPTIONS.get(name),
                [rule.kind for rule in rules if name in rule.columns],
            )
            for name, data_type in model_dfs[model].dtypes
        ]
        parents = ",".join(
            sorted(relation_names[parent] for parent in _get_upstream_models(model))
        )
        entries.append(
            (
                relation_names[model],
                "view" if model == "staging" else "table",
                row_count,
                len(rules),
                parents,
                columns,
            )
        )
    catalog = platform.warehouse.table(platform.settings.schemas.quality, "catalog")
    return publish(
        create_local_df(platform.spark, entries, CATALOG_SCHEMA).coalesce(1), catalog
    )


def _get_upstream_models(model: str) -> list[str]:
    """Return a model's direct dependencies, replacing the inlined ``enriched`` model with its own dependencies."""
    sources = MODEL_DEPENDENCIES.get(model, ())
    return [
        parent
        for source in sources
        for parent in (MODEL_DEPENDENCIES[source] if source == "enriched" else [source])
    ]
