"""Build reference tables from the company table: the zone directory and the industry catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame

from firmsift.functions.zones import ZONE_PATTERN
from firmsift.operators import catalogues
from firmsift.plans.enrich import look_up_missing
from firmsift.plans.job import (
    JobResult,
    finish_job,
    save,
    run_concurrently,
    collect_aggregates,
)
from firmsift.sources.keyed_table import KeyedTable
from firmsift.sources.scratch import materialize
from firmsift.sources.sinks import read_table


def build_zone_directory(
    df: DataFrame, output: str, zone_pattern: str = ZONE_PATTERN
) -> JobResult:
    """Assign each zone company to the zone named in its address, ignoring case and accents.

    Overwrites three tables in `output`: `companies`, which is returned; `zones`, one row per named zone; and
    `without_zone_name`, the companies that pass the zone filter but have no zone name.
    """
    assigned = materialize(catalogues.assign_zones(df, zone_pattern))
    zone_sizes = materialize(catalogues.count_companies_by_zone(assigned))
    companies = catalogues.with_zone_sizes(assigned, zone_sizes)
    without_zone_name = (
        assigned.filter("zone.zone_name = ''").select("*", "zone.*").drop("zone")
    )
    report = run_concurrently(
        lambda: save(companies, output, "companies"),
        lambda: save(
            zone_sizes.filter("zone.zone_name != ''").select("zone.*", "n_companies"),
            output,
            "zones",
        ),
        lambda: save(without_zone_name, output, "without_zone_name"),
        lambda: collect_aggregates(
            zone_sizes,
            n_zones="count_if(zone.zone_name != '')",
            n_companies="coalesce(sum(n_companies), 0)",
            n_without_zone_name="coalesce(sum(n_companies) FILTER (WHERE zone.zone_name = ''), 0)",
        ),
    )
    return finish_job(
        "zone directory",
        read_table(df.sparkSession, report["companies"], companies.schema),
        report,
    )


def build_industry_tables(
    df: DataFrame, lookup_fetches: DataFrame, store: KeyedTable, output: str
) -> JobResult:
    """Explode each company's industry list, first looking up any tax codes missing from the store.

    Overwrites three tables in `output`: `company_industries`, which is returned; `catalogue`, one row per industry code;
    and `unmatched_companies`, those with no entries or whose main industry matches none of their industry codes.
    """
    lookup_result = look_up_missing(df, lookup_fetches, store)
    registered = materialize(
        catalogues.explode_registered_industries(lookup_result.rows)
    )
    catalogue = materialize(catalogues.build_industry_catalogue(registered))
    company_industries = catalogues.with_catalogue(registered, catalogue)
    report = lookup_result.report | save(
        company_industries, output, "company_industries"
    )
    saved_industries = read_table(
        df.sparkSession, report["company_industries"], company_industries.schema
    )
    unmatched = materialize(
        catalogues.unmatched_companies(lookup_result.rows, saved_industries)
    )
    report |= run_concurrently(
        lambda: save(catalogue, output, "catalogue"),
        lambda: save(unmatched, output, "unmatched_companies"),
        lambda: collect_aggregates(catalogue, n_industry_codes="count(*)"),
        lambda: collect_aggregates(
            unmatched,
            n_without_entries="count_if(reason = 'no_entries')",
            n_main_industry_unmatched="count_if(reason = 'main_industry_unmatched')",
        ),
    )
    return finish_job("industry tables", saved_industries, report)
