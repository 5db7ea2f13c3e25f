"""Small adversarial input tables for fuzz tests. All pages, names, contacts and corrupted bytes are synthetic.

Pages are random sequences of fragments, so unclosed, misnested and truncated tags are far more common than on real sites.
"""

import json
import random
import unicodedata
from datetime import UTC, datetime, timedelta

from tests.plain.sheets import HEADERS

START = datetime(2026, 3, 1, 22, 30, tzinfo=UTC)
HEADING = "<h1>Danh sách công ty thành lập tháng 02/2026</h1>"
CODES = [f"00000000{number:02d}" for number in range(40)] + [
    "0000000001-001",
    "1.5",
    "a(b",
    "x\\E",
    "NaN",
    "",
]


def to_nfd(text):
    return unicodedata.normalize("NFD", text)


ZONE_ADDRESSES = [
    "Lô CN-01, Tỉnh A",
    "KCN Tân Bình,  TỈNH A ",
    "KHU\xa0KINH\tTẾ Vũng Áng",
    to_nfd("Khu chế xuất Tân Thuận, Tỉnh A"),
    "khucongnghiep,",
    "Industrial  Park 2, kcnc, Tỉnh B",
    "Cụm công nghiệp, CCN 5, KhuCN",
]
OTHER_ADDRESSES = [
    "số 5 đường CN11",
    "đkcn, Tỉnh B",
    "kcn_1",
    "12kcn",
    "ệkcx x",
    "Tòa nhà Công Nghệ",
]
EDGE_CASE_DATES = [
    "31/02/2026",
    "1/2/2026",
    "2026-02-03",
    "10/02/2026 (x)",
    "01/01/1899",
    " 02/2026",
    "2026-2-3",
]
DATES = ["10/02/2026"] * 21 + EDGE_CASE_DATES
HTML_FRAGMENTS = [
    *(
        "<div>",
        "</div>",
        "<DIV class='tax-info  detail'>",
        "</DIV >",
        "<p>",
        "</p>",
        "<li>",
        "</li>",
        "<b>",
        "</b>",
    ),
    *(
        "<br>",
        "</br>",
        "<br/>",
        "<div/>",
        "<x-y a=b/>",
        "</x-y>",
        '<span title="a > b" class=result-item>',
        "</span>",
    ),
    *(
        "<h1>",
        "</h1>",
        "<h1/>",
        "<title>",
        "</title>",
        "<template>",
        "</template>",
        "</template>",
        "<template/>",
    ),
    *(
        "<!-- <a href='/x-com-0.htm'>Email: x</a> -->",
        "<!DOCTYPE html>",
        "<?xml ?>",
        "<!--> -->",
        "<script/>",
    ),
    *(
        "<script>if(a<b){x='</p></scripts>Email: y'}</script>",
        "<STYLE a='>'>li>a{}</style >",
        "<scripts>",
        "<i =x>",
    ),
    *(
        "a < b",
        "<3",
        "</ x>",
        "<>",
        " ",
        "\n",
        "\xa0",
        "\r\n",
        "\x1c",
        "\x1f",
        "\u2028",
        "\u180e",
        "\x01",
        "😀",
        "İ",
    ),
    *(
        "&amp;lt;",
        "&nbsp;",
        "&#7879;",
        "&#X1ec7;",
        "&#128512;",
        "&#xFEFF;",
        "&#10;",
        "&#150;",
        "&#0;",
        "&#xD800;",
    ),
    *(
        "&#99999999999999999999;",
        "&#00065;",
        "&apos;",
        "&amp",
        "&am<i></i>p;",
        "&Ocirc;",
        "văn bản",
        ":",
        "x  y",
    ),
]
LISTING_PARTS = [
    *(
        "</a>",
        "</a>",
        "Địa chỉ:",
        "ĐỊA CHỈ :",
        "Mã số thuế :",
        "mã số thuế: 0012-3",
        "0000000007",
        "KCN 9",
    ),
    *(
        "<a name=x>",
        "<a href>",
        '<a href="">',
        "<a data-href='/a-com-1.htm'>",
        '<a href="/a-com-1.html">',
    ),
    *(
        '<a href="/a-com-1.htm#x">',
        "<A HREF=/a-com-2.htm>",
        "<a title='href=/no' href='a-com-3.htm'>",
    ),
    *('<a href="../x/.././a-com-4.htm">', '<a href="//danhba.example/a-com-5.htm"/>'),
    *(
        '<a href="http://other.example/a-com-6.htm">',
        "<a href=?a-com-.htm>",
        '<a href="/a&#45;com-7.htm" href="/b">',
    ),
    *(
        '<a href="/x//../y/..?q=/../a-com-8.htm">',
        '<a href = "/a-com-9.htm">',
        '<a href="/thang-02/2026/page-14">',
    ),
    *('<a href="/thang-01/2026/page-99">', "tìm thấy\xa01.234,5 hồ sơ công ty"),
    *(
        '<a href="/thang-02/2026/page-99999999999999999999">',
        "TÌM THẤY . HỒ SƠ CÔNG TY",
    ),
]
DETAIL_PARTS = [
    *(
        "Email:",
        "EMAIL : a@b.example",
        "Số điện thoại: 1",
        "Điện thoại :",
        "Địa chỉ: A Địa chỉ thuế:",
        "MST:",
        "Tên",
    ),
    *(
        "Mã số thuế - 0317",
        "Mã số thuế -",
        "Mã số thuế",
        "Ngành nghề: x Ngành nghề chính: y",
        "Trạng thái::",
        "0123",
    ),
    *(
        to_nfd("Địa chỉ: Z"),
        "Ngày hoạt động: 01/02/2026",
        "Tên quốc tế  :",
        "İİ Tên viết tắt: İ",
        "<br>",
        "<br>",
    ),
]
LOOKUP_PARTS = [
    *(
        "<table>",
        "<table class='x table-taxinfo'>",
        "<table class=table-taxinfo2>",
        "</table>",
        "<tr>",
        "</tr>",
    ),
    *(
        "<td>",
        "</td>",
        "<td></td>",
        "<th>Mã</th>",
        "<th>Ngành</th>",
        "<tr><td>01</td><td>Dệt <b>l</b>ụa</td></tr>",
    ),
    *(
        "<table><tr><th>Mã Ngành</th></tr>",
        "<tr><td>02</td><td> </td></tr>",
        "NGÀNH\nNGHỀ CHÍNH",
    ),
    "Ngành nghề chính: May",
    *(
        "<table class=table-taxinfo><tr><td>Ngành <b>nghề</b> chính</td><th>-</th><td>Mộc</td></tr>",
        "<dl>",
        "</dl>",
    ),
    *(
        "<dt>",
        "<dt> Vốn điều lệ </dt>",
        "<dd>5  tỷ</dd>",
        "<dd></dd>",
        "<DT>Loại hình:</DT>",
        "x" * 210,
    ),
    *("Ngành nghề kinh doanh", "Vốn điều lệ 9", "<input name=q>"),
    "<INPUT data-name=a TYPE='text' placeholder='&lt;'>",
]
INVALID_UTF8_BYTES = [
    b"",
    b"\xff~1",
    b"\xef\xbf\xef\xbf\xbd~0",
    b"\xc0\xaf",
    b"\xed\xa0\x80",
    b"\xef\xbb\xbf\xf4\x90",
]
FILE_NAMES = ["page_{:03d}.csv"] * 6 + [
    "page_{:04d}.csv",
    "Page_{}.csv",
    "page_{}.csv\n",
    "page_{:010d}.csv",
]
MALFORMED_CODES = [" 00000 00012\xa0", "13", "14.0", "0000000015.0"]
INDUSTRY_LISTS = [
    "01 - Dệt; lụa; 02 - May; 01 - Dệt",
    "x 3 - y;4 - z",
    "5 - ; 6 - x",
    "",
    None,
]
EDGE_CASE_DOCUMENTS = [
    *(
        "{}",
        "[]",
        "null",
        "",
        '{"a": null}',
        '{"a": {}, "b": 1}',
        '{"a": {}} x',
        "{'a': {}}",
        '{"a": {"status": NaN}}',
    ),
    *(
        '{"a": {"status": "x"}, "b": {}, "a": {"industry": "y"}}',
        '{"a": {}}, "seal": "0"}',
        '{"a": ""}',
        '{"a": []}',
    ),
    '{"a": {"status": 1.5, "industry": {"x": [1, "é", null]}, "industry_codes": true, "capital": 1}}',
]


def company_url(number):
    return f"https://danhba.example/a-com-{number}.htm"


def card(number, address="", name=None):
    fields_html = (
        f" <span>Địa chỉ: {address}</span> <span>Mã số thuế: {number:010d}</span>"
    )
    return f'<li><a href="/a-com-{number}.htm">{name or f"Công ty {number}"}</a>{fields_html}</li>'


def listing_fetch(fetch_id, page_no, html, minute=0):
    fetched_at = START + timedelta(minutes=minute)
    return {
        "fetch_id": fetch_id,
        "page_no": page_no,
        "url": "list",
        "fetched_at": fetched_at,
        "error": None,
        "html": html,
    }


def detail_fetch(fetch_id, number, body, minute=0, error=None, http_status=None):
    fetched_at = START + timedelta(minutes=minute)
    url = company_url(number)
    response = {"http_status": http_status, "error": error, "body": body}
    return {
        "fetch_id": fetch_id,
        "detail_url": url,
        "fetched_at": fetched_at,
    } | response


def page_file(file_id, file_name, content, source_dir="run_a", minute=0):
    modified_at = START + timedelta(minutes=minute)
    return {
        "file_id": file_id,
        "source_dir": source_dir,
        "file_name": file_name,
        "modified_at": modified_at,
        "content": content,
    }


class FuzzDataGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def any_of(self, *options):
        return self.random.choice(options)

    def minute(self):
        return 45 * self.random.randrange(4)

    def address(self):
        return self.any_of("", *ZONE_ADDRESSES, *OTHER_ADDRESSES)

    def soup(self, fragments, fragment_limit=25):
        return "".join(
            self.any_of(*self.any_of(HTML_FRAGMENTS, fragments))
            for _ in range(self.random.randrange(fragment_limit))
        )

    def damaged(self, text):
        return self.any_of(
            *[text] * 7, text[: self.random.randrange(len(text) + 1)], None
        )

    def with_copies(self, fetches):
        with_duplicates = fetches + self.random.choices(fetches, k=len(fetches) // 5)
        return self.random.sample(with_duplicates, len(with_duplicates))

    def listing(self, fetch_id):
        numbers = [0, *self.random.sample(range(1, 90), self.random.randrange(13))]
        cards = (
            card(number, self.address(), self.any_of(None, "😀", "12"))
            for number in numbers
        )
        html = (
            self.any_of(HEADING, HEADING, HEADING.upper())
            + "".join(cards)
            + self.soup(LISTING_PARTS, 60)
        )
        page_no = self.any_of(
            1, *self.random.sample([2, 3, 4, 5, 6, 8, 9, 10, 11, 12, 1000], 2)
        )
        return listing_fetch(
            fetch_id,
            page_no,
            None if page_no == 5 else self.damaged(html),
            self.minute(),
        )

    def detail(self, fetch_id):
        fields_html = (
            f"<p>Ngày cấp: {self.any_of(*DATES)}</p><p>Địa chỉ:</p>{self.address()}"
        )
        html = self.damaged(
            self.soup(DETAIL_PARTS, 5) + fields_html + self.soup(DETAIL_PARTS, 30)
        )
        body = (
            None if html is None else self.any_of(*[html] * 5, "<p>MST: 1</p>").encode()
        )
        if body:
            offset = self.random.randrange(len(body))
            invalid_bytes = self.any_of(*INVALID_UTF8_BYTES)
            body = body[:offset] + invalid_bytes + body[offset:]
        number = self.any_of(0, *self.random.sample(range(100), 2))
        error = self.any_of("HTTPError", "TimeoutError", None)
        return detail_fetch(
            fetch_id,
            number,
            body,
            self.minute(),
            error,
            self.any_of(200, 403, 429, 500, 503, None),
        )

    def search(self, fetch_id, base_url, path_template):
        tax_code = self.any_of(*CODES[10:])
        path = path_template.format(tax_code)
        links = [f'<a href="{path}">'] * 2 + [
            f'<a href="{base_url}{path}">{tax_code}',
            f'<a href="{path.upper()}x.html">',
        ]
        return {
            "fetch_id": fetch_id,
            "mst": tax_code,
            "stage": self.any_of(*["search", "follow"] * 6, "other"),
            "url": self.any_of(
                base_url + path, base_url + path, base_url + "/find", None
            ),
            "fetched_at": START + timedelta(minutes=self.minute()),
            "error": self.any_of("TimeoutException", "", None),
            "html": self.damaged(self.soup(links, 6) + self.soup(LOOKUP_PARTS, 50)),
        }

    def sheet(self, file_id):
        def format_csv_cell(cell):
            should_quote = set(cell) & set('",\r\n') or self.random.random() < 0.2
            return '"' + cell.replace('"', '""') + '"' if should_quote else cell

        column_names = [
            *HEADERS.values(),
            "ma_so_thue",
            "Địa chỉ",
            "Link chi tiết",
            "Người phụ trách",
            "EMAIL",
            "",
            "a.b`",
        ]
        header = self.any_of(
            list(HEADERS.values()),
            self.random.sample(column_names, self.random.randrange(1, 12)),
        )
        cells = [
            "",
            "",
            "007",
            " x ",
            "nan",
            'a"b',
            "a\\",
            "a\r\n\nb",
            "\ufeff",
            *ZONE_ADDRESSES[:4],
        ]
        records = [
            self.random.choices(cells, k=len(header))
            for _ in range(self.random.randrange(6))
        ]
        line_ending = self.any_of("\n", "\r\n", "\n\r\n")
        text = self.any_of("", "\ufeff", "\n")
        text += line_ending.join(
            ",".join(map(format_csv_cell, row)) for row in [header, *records]
        )
        text += self.any_of(
            *["", line_ending] * 6, "\n,", '\na"b', '\n"a"b', "\r", '\n""'
        )
        page_no = self.any_of(0, 1, 1, 1, 1000, *range(2, 20))
        name = self.any_of(*FILE_NAMES).format(page_no)
        return page_file(
            file_id,
            name,
            self.damaged(text),
            self.any_of("a", "b", "../c", "Z"),
            self.minute(),
        )

    def company(self, row_id):
        words = self.random.choices(
            ["Vải Lưới", "Hoa", "Hòa", "Sen", "😀"], k=self.random.randrange(4)
        )
        name = " ".join(["CÔNG TY TNHH SẢN XUẤT", *words])
        texts = (
            None,
            "",
            " \xa0",
            ' a,"b"\\',
            "x\r\ny\rz\n",
            "nan",
            "#\x00",
            "\ufeff",
            '""',
            "ΟΔΟΣ İ",
            "\t",
            "null",
        )
        return dict(
            zip(HEADERS, self.random.choices(texts, k=len(HEADERS)), strict=True)
        ) | {
            "row_id": row_id,
            "ten_tieng_viet": self.any_of(
                name, name, to_nfd(name).lower(), f" {name}x", "ab", "\uffee", None
            ),
            "ma_so_thue": self.any_of(
                *CODES, *CODES[:1] * 25, *[None] * 8, *MALFORMED_CODES
            ),
            "dia_chi": self.any_of(*ZONE_ADDRESSES, *OTHER_ADDRESSES, *texts[:3]),
            "dien_thoai": self.any_of(
                None, "1234567", f"(00) 0000.{self.random.randrange(400):03d}"
            ),
            "email": self.any_of(
                None,
                "không có",
                f" {self.any_of('a', 'A')}{self.random.randrange(400)}@x.example",
            ),
            "ngay_cap": self.any_of(
                *DATES, None, "29/02/2024", "00/02/2026", "5/13/2025"
            ),
            "detail_url": self.any_of(
                None, " ", f"{company_url(self.random.randrange(300))} "
            ),
            "page_source": self.random.randrange(9),
        }

    def result(self):
        return {
            "status": self.any_of(
                "ok",
                "ok",
                "ok_but_empty",
                "not_found",
                "error:TimeoutException",
                "error",
                "Error",
            ),
            "industry": self.any_of(
                "May", " MAY ", to_nfd("Mộc"), "", None, "\xa0", '"/\\\n\t 😀'
            ),
            "industry_codes": self.any_of(*INDUSTRY_LISTS),
        }

    def checkpoint(self, checkpoint_id):
        document = {
            tax_code: self.result() for tax_code in self.random.sample(CODES, 3)
        }
        generated_json = self.damaged(
            json.dumps(document, indent=2, ensure_ascii=self.any_of(True, False))
        )
        return {
            "checkpoint_id": checkpoint_id,
            "file_path": "worker/checkpoint.json",
            "saved_at": START + timedelta(minutes=self.minute()),
            "content": (
                EDGE_CASE_DOCUMENTS[checkpoint_id]
                if checkpoint_id < len(EDGE_CASE_DOCUMENTS)
                else generated_json
            ),
        }


def generate_fuzz_tables(seed=1, size=400):
    fuzzer = FuzzDataGenerator(seed)
    files_by_path = {
        (file["source_dir"], file["file_name"]): file
        for file in map(fuzzer.sheet, range(size))
    }
    portal_url_parts = "https://congtin.example", "/ma-so-thue/a-mst-{}.html"
    return {
        "listing_fetches": fuzzer.with_copies(
            [fuzzer.listing(number) for number in range(size // 4)]
        ),
        "detail_fetches": fuzzer.with_copies(
            [fuzzer.detail(number) for number in range(size)]
        ),
        "lookup_fetches": fuzzer.with_copies(
            [fuzzer.search(n, "https://tracuu.example", "/{}-a") for n in range(size)]
        ),
        "portal_fetches": fuzzer.with_copies(
            [fuzzer.search(number, *portal_url_parts) for number in range(size)]
        ),
        "page_files": list(files_by_path.values()),
        "company_rows": [
            fuzzer.company(3 * number - 5)
            for number in fuzzer.random.sample(range(size), size)
        ],
        "lookup_store": [
            {"mst": tax_code} | fuzzer.result() for tax_code in CODES[::2]
        ],
        "checkpoint_files": [fuzzer.checkpoint(number) for number in range(size // 5)],
        "pages": [
            {"page_id": number, "html": fuzzer.damaged(fuzzer.soup(LISTING_PARTS, 40))}
            for number in range(size)
        ],
    }
