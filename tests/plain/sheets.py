"""Plain-Python reference implementations for reading, validating and merging per-page CSV files."""

import re
from collections import Counter

from tests.plain.text import group_rows, in_zone, add_row_numbers

HEADERS = {
    "ten_tieng_viet": "Tên Tiếng Việt",
    "ten_tieng_anh": "Tên Tiếng Anh",
    "ma_so_thue": "Mã số thuế",
    "dia_chi": "Địa chỉ",
    "nguoi_dai_dien": "Người đại diện",
    "dien_thoai": "Điện thoại",
    "email": "Email",
    "ngay_cap": "Ngày cấp",
    "listing_page": "Trang listing",
    "detail_url": "Link chi tiết",
    "ghi_chu": "Ghi chú",
}
REQUIRED = ["Tên Tiếng Việt", "Mã số thuế", "Link chi tiết"]


def read_csv(content):
    """Parse CSV content into lists of cells, header first. Return None if it is empty or malformed."""
    text = (content or "").removeprefix("\ufeff")
    rows, cells, state = [], [""], "new_line"
    for pos, char in enumerate(text + "\n"):
        if state == "quoted":
            state = "closed" if char == '"' else state
            cells[-1] += char * (char != '"')
        elif char == '"' and state != "bare":
            cells[-1] += char * (state == "closed")
            state = "quoted"
        elif char == ",":
            cells, state = [*cells, ""], "new_cell"
        elif char == "\n":
            rows += [cells] * (state != "new_line")
            cells, state = [""], "new_line"
        elif text[pos : pos + 2] != "\r\n":
            if char in '"\r' or state == "closed":
                return None
            cells[-1], state = cells[-1] + char, "bare"
    return rows if state != "quoted" and len({len(row) for row in rows}) == 1 else None


def parse_records(file):
    header, *records = read_csv(file["content"]) or [[]]
    names = [
        next((name for name in (display_name, column) if name in header), None)
        for column, display_name in HEADERS.items()
    ]
    return [
        tuple((name and cells[header.index(name)]) or None for name in names)
        for cells in records
    ]


def page_of(file):
    match = re.fullmatch(r"page_([0-9]{1,9})\.csv", file["file_name"])
    return match and int(match[1])


def group_page_versions(tables):
    """Group files by page number, latest first, breaking ties by source directory and file name."""
    sorted_files = sorted(
        tables["page_files"], key=lambda file: (file["source_dir"], file["file_name"])
    )
    files_by_page = group_rows(
        sorted(sorted_files, key=lambda file: file["modified_at"], reverse=True),
        page_of,
    )
    return {page: files_by_page[page] for page in sorted(files_by_page.keys() - {None})}


def exported_files(tables):
    numbered_files = filter(page_of, tables["page_files"])
    return [
        file
        for file in numbered_files
        if file["file_name"] == f"page_{page_of(file):03d}.csv"
    ]


def newest_page_files(tables):
    for page, files in group_page_versions(tables).items():
        yield page, *map(
            files[0].get, ("file_id", "source_dir", "file_name", "modified_at")
        ), len(files)


def missing_page_files(tables):
    for source_dir, files in group_rows(exported_files(tables), "source_dir").items():
        pages = sorted(map(page_of, files))
        for prev_page, next_page in zip([0, *pages], pages, strict=False):
            if next_page - prev_page > 1:
                yield source_dir, prev_page + 1, next_page - 1, next_page - prev_page - 1


def page_file_checks(tables):
    for file in tables["page_files"]:
        if rows := read_csv(file["content"]):
            missing_columns = ", ".join(
                name for name in REQUIRED if name not in rows[0]
            )
            yield file["file_id"], True, len(rows[0]), len(
                rows
            ) - 1, missing_columns, not missing_columns
        else:
            yield file["file_id"], False, None, None, None, False


def read_page_files(tables):
    return [
        (file["file_id"], *record)
        for file in tables["page_files"]
        for record in add_row_numbers(parse_records(file))
    ]


def stream_merge_page_files(tables):
    for page, (latest, *_) in group_page_versions(tables).items():
        yield from (
            (page, row_no, latest["file_id"], *cells)
            for row_no, cells in enumerate(parse_records(latest), 1)
        )


def merge_page_files(tables):
    return add_row_numbers(
        (page, *rest) for page, _, *rest in stream_merge_page_files(tables)
    )


def page_version_diff(tables):
    for page, files in group_page_versions(tables).items():
        versions = [file for file in files if read_csv(file["content"])][:2]
        if len(versions) == 2:
            new, old = (
                {cells[9]: cells for cells in reversed(parse_records(file)) if cells[9]}
                for file in versions
            )
            for url in new | old:
                comparisons = zip(
                    HEADERS, new.get(url, ()), old.get(url, ()), strict=False
                )
                changed_columns = ",".join(
                    name
                    for name, new_value, old_value in comparisons
                    if new_value != old_value
                )
                change = (
                    "changed"
                    if changed_columns
                    else "added" if url in new else "removed"
                )
                if new.get(url) != old.get(url):
                    yield page, url, versions[0]["file_id"], versions[1][
                        "file_id"
                    ], change, changed_columns


def merge_summary(tables):
    latest_file_ids = {
        files[0]["file_id"] for files in group_page_versions(tables).values()
    }

    def classify_file(file):
        is_superseded = file["file_id"] not in latest_file_ids
        skip_conditions = (
            page_of(file) is None,
            is_superseded,
            not read_csv(file["content"]),
            not parse_records(file),
        )
        return [*skip_conditions, True].index(True)

    for source_dir, files in group_rows(tables["page_files"], "source_dir").items():
        status_counts = Counter(map(classify_file, files))
        n_rows = sum(
            len(parse_records(file))
            for file in files
            if file["file_id"] in latest_file_ids
        )
        yield source_dir, len(files), *(
            status_counts[index] for index in range(5)
        ), n_rows


def refilter_page_files(tables):
    for file in exported_files(tables):
        file_metadata = file["file_id"], file["source_dir"], page_of(file)
        header, *records = read_csv(file["content"]) or [None]
        if header is None:
            yield *file_metadata, "unreadable", None, None, None
            continue
        can_filter = records and "Địa chỉ" in header
        retained_row_nos = [
            str(n)
            for n, cells in enumerate(records, 1)
            if not can_filter or in_zone(cells[header.index("Địa chỉ")])
        ]
        yield *file_metadata, "filtered" if can_filter else "unchanged", len(
            records
        ), len(retained_row_nos), ",".join(retained_row_nos)


def export_company_sheet(tables):
    def sort_key(row):
        return row["ma_so_thue"] or "", row["ten_tieng_viet"] or "", row["row_id"]

    return add_row_numbers(
        [row[name] or "" for name in HEADERS]
        for row in sorted(tables["company_rows"], key=sort_key)
    )
