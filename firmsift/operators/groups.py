"""Group rows and companies that are transitively connected by shared tax codes, URLs or contact details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmsift.functions.text import normalize_space
from firmsift.operators.companies import with_tax_code_key
from firmsift.operators.components import connected_components
from firmsift.operators.joins import without_broadcast, lookup_join
from firmsift.operators.rows import compute_once
from firmsift.sources.scratch import materialize

MIN_PHONE_DIGITS = 8


def group_by_identity(df: DataFrame) -> DataFrame:
    """Group rows that share a tax code or URL, directly or transitively.

    Tax codes and URLs are the nodes and each row is an edge between them, so duplicate rows do not grow the graph.
    """
    identifiers = compute_once(
        with_tax_code_key(df), url=normalize_space("detail_url")
    ).selectExpr(
        "row_id",
        "concat('code ', mst) AS code",
        "concat('link ', nullif(url, '')) AS link",
    )
    row_nodes = identifiers.selectExpr(
        "row_id", "coalesce(code, link) AS node", "coalesce(link, code) AS other_node"
    )
    edges = row_nodes.filter("node IS NOT NULL")
    components = connected_components(edges.selectExpr("node AS a", "other_node AS b"))
    node_stats = edges.groupBy("node").agg(
        F.expr("min(row_id) AS first_row"), F.expr("count(*) AS node_rows")
    )
    nodes = materialize(without_broadcast(node_stats).join(components, "node"))
    groups = nodes.groupBy("component").agg(
        F.expr("min(first_row) AS group_id"),
        F.expr("sum(node_rows) AS n_rows"),
        F.expr("count_if(startswith(node, 'code ')) AS n_codes"),
    )
    node_groups = lookup_join(
        nodes.select("node", "component"), groups, "component"
    ).drop("component")
    return lookup_join(
        row_nodes.select("row_id", "node"), node_groups, "node"
    ).selectExpr(
        "row_id",
        "coalesce(group_id, row_id) AS group_id",
        "coalesce(n_rows, 1) AS n_rows",
        "coalesce(n_codes, 0) AS n_codes",
    )


def group_by_contact(df: DataFrame) -> DataFrame:
    """Group companies that share a phone number or email address, directly or transitively.

    Each contact is its own node, so n companies sharing a phone number produce n edges rather than n * n pairs.
    """
    cleaned = compute_once(
        with_tax_code_key(df).filter("mst IS NOT NULL"),
        phone=F.regexp_replace("dien_thoai", "[^0-9]+", ""),
        mailbox=F.lower(normalize_space("email")),
    )
    contacts_sql = f"""array(if(length(phone) >= {MIN_PHONE_DIGITS}, concat('phone ', phone), NULL),
                         if(contains(mailbox, '@'), concat('mailbox ', mailbox), NULL))"""
    edges = cleaned.selectExpr(
        "mst AS a", f"explode_outer(array_compact({contacts_sql})) AS contact"
    )
    components = connected_components(
        edges.selectExpr("a", "coalesce(contact, a) AS b")
    )
    # Keep only company nodes: normalized tax codes never contain a space, while contact nodes always do.
    companies = materialize(
        components.filter("NOT contains(node, ' ')").withColumnRenamed("node", "mst")
    )
    groups = companies.groupBy("component").agg(
        F.expr("min(mst) AS group_mst"), F.expr("count(*) AS n_companies")
    )
    return lookup_join(companies, groups, "component").drop("component")
