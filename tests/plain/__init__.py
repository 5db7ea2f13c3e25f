"""Brute-force Python reference implementations of the queries, written for clarity and sharing no code with the library.

Each function is named after its query, takes the tables as lists of dicts and returns the rows as tuples.
"""

from tests.plain import companies, crawl, lookups, probes, sheets


def expected_rows(query_name: str, tables: dict[str, list[dict]]) -> list[tuple]:
    module = next(
        module
        for module in (crawl, sheets, lookups, probes, companies)
        if hasattr(module, query_name)
    )
    return [tuple(row) for row in getattr(module, query_name)(tables)]
