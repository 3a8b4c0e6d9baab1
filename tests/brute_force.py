"""Row-by-row reference implementations, used as test oracles for jobs that cannot be expressed in SQL."""

import re
from html.parser import HTMLParser
from urllib.parse import urljoin

from listingworks.queries import cards_sql, cleaning_sql
from listingworks.schemas import CLEAN, LISTING_CARDS, RAW_FIELDS, STAGING
from tests.support import RUN_TIME, create_arrow_table, read_rows, run_sql

BLOCK_TAGS = {"div", "p", "li", "ul", "br", "h1", "h2", "h3", "h4", "h5", "h6"}


class CardCollector(HTMLParser):
    """HTML parser that collects each card as ``(href, lines)``, where a line is a list of text nodes."""

    def __init__(self):
        super().__init__()
        self.cards = []
        self.lines = None
        self.is_hidden = False

    def handle_starttag(self, tag, attrs):
        self.handle_endtag(tag)
        self.is_hidden = tag in ("script", "style")
        href = next((value for name, value in attrs if name == "href"), None) or ""
        if tag == "a" and ".htm" in href:
            self.lines = [[""]]
            self.cards.append((href, self.lines))

    def handle_endtag(self, tag):
        self.is_hidden = False
        if tag == "a":
            self.lines = None
        elif self.lines and tag in BLOCK_TAGS:
            self.lines.append([""])
        elif self.lines and tag not in ("script", "style"):
            self.lines[-1].append("")

    def handle_data(self, data):
        if self.lines and not self.is_hidden:
            self.lines[-1][-1] += data


def normalize_whitespace(text):
    return re.sub(r"[ \t-\r\xa0]+", " ", text).strip(" ")


def extract_cards(page):
    collector = CardCollector()
    collector.feed(page["html"] or "")
    collector.close()
    return [
        {
            "page_id": page["page_id"],
            "card_pos": position,
            "link": urljoin(page["url"], href),
            "card_text": "\n".join(
                filter(None, (normalize_whitespace("".join(line)) for line in lines))
            ),
            "date_hint": next(
                (
                    normalize_whitespace(s)
                    for line in lines
                    for s in line
                    if "il y a" in normalize_whitespace(s)
                ),
                "Date Unknown",
            ),
        }
        for position, (href, lines) in enumerate(collector.cards)
    ]


def tagged_pages(data_dir, page_limit=50, category=None):
    """Return pages of the given category (default: all enabled), adding ``category``, ``page_no`` and ``cards``."""
    category_by_url = {
        row["base_url"]: row["category"]
        for row in read_rows(data_dir, "category_urls")
        if (row["category"] == category if category else row["enabled"])
    }
    pages = []
    for page in read_rows(data_dir, "result_pages"):
        base_url, _, query = page["url"].partition("#")[0].partition("?")
        page_no = next(
            (
                value
                for name, _, value in (p.partition("=") for p in query.split("&"))
                if name == "p"
            ),
            "",
        )
        if (
            base_url in category_by_url
            and re.fullmatch("[0-9]{1,9}", page_no)
            and 1 <= int(page_no) <= page_limit
        ):
            pages.append(
                {
                    **page,
                    "category": category_by_url[base_url],
                    "page_no": int(page_no),
                    "cards": extract_cards(page),
                }
            )
    return pages


def crawl_key(page):
    return page["crawl_id"], page["category"]


def pages_before_first_empty(pages):
    empty_pages = [page for page in pages if not page["cards"]]
    return [
        p
        for p in pages
        if not any(
            crawl_key(e) == crawl_key(p) and e["page_no"] <= p["page_no"]
            for e in empty_pages
        )
    ]


def records_of(data_dir, pages):
    """Extract raw records from the pages' cards, ordered by page and card position."""
    sorted_pages = sorted(pages, key=lambda page: page["page_id"])
    cards = [
        {**card, "category": page["category"]}
        for page in sorted_pages
        for card in page["cards"]
    ]
    table = create_arrow_table(
        ({**card, "card_id": card_id} for card_id, card in enumerate(cards)),
        LISTING_CARDS,
    )
    fields = run_sql(
        data_dir, cards_sql.EXTRACT_LISTING_RECORDS, listing_cards=table
    ).sort_by("card_id")
    return [
        {"page_id": card["page_id"], "card_pos": card["card_pos"], **record}
        for card, record in zip(
            cards, fields.drop_columns("card_id").to_pylist(), strict=True
        )
    ]


def nightly_records(data_dir, pages=None, run_time=RUN_TIME):
    """Return the records that a nightly run stages from the given tagged pages (default: all)."""
    valid_pages = pages_before_first_empty(
        tagged_pages(data_dir) if pages is None else pages
    )
    return [
        {**record, "scraped_at": run_time}
        for record in records_of(data_dir, valid_pages)
    ]


def expected_new_listings(data_dir, records, stored):
    """Clean the records in the given order and return the listings they would add to ``stored``, without ids."""
    first_id = max((row["id"] for row in stored), default=0) + 1
    staged = create_arrow_table(
        (
            {**record, "id": record_id}
            for record_id, record in enumerate(records, first_id)
        ),
        STAGING,
    )
    tables = {
        "staged_listings": staged,
        "stored_listings": create_arrow_table(stored, CLEAN),
    }
    return (
        run_sql(data_dir, cleaning_sql.REPLAY_DAILY_RUNS, **tables)
        .drop_columns("id")
        .to_pylist()
    )


def parse_csv_records(content):
    """Parse CSV content one character at a time, returning ``(fields, is_truncated)`` for each record."""
    records = []
    fields = [""]
    state = "new_record"
    position = 0
    while position < len(content):
        lookahead = content[position : position + 2]
        token = (
            lookahead
            if lookahead == ('""' if state == "quoted" else "\r\n")
            else lookahead[0]
        )
        position += len(token)
        if state == "quoted":
            if token == '"':
                state = "plain"
            else:
                fields[-1] += token[0]
        elif token in ("\n", "\r\n"):
            if state != "new_record":
                records.append((fields, False))
            fields, state = [""], "new_record"
        elif token == ",":
            fields, state = [*fields, ""], "new_field"
        elif token == '"' and state != "plain":
            state = "quoted"
        else:
            fields[-1] += token
            state = "plain"
    return records if state == "new_record" else [*records, (fields, state == "quoted")]


def backup_records(data_dir):
    """Return the valid records from all backup files in order, and the file id of each malformed record."""
    valid_records, malformed_file_ids = [], []
    for file in sorted(
        read_rows(data_dir, "backup_files"),
        key=lambda file: (file["written_on"], file["file_id"]),
    ):
        for fields, is_truncated in parse_csv_records(file["content"] or ""):
            if is_truncated or len(fields) != len(RAW_FIELDS):
                malformed_file_ids.append(file["file_id"])
            elif tuple(fields) != RAW_FIELDS:
                values = {
                    name: value or None for name, value in zip(RAW_FIELDS, fields)
                }
                valid_records.append(
                    {
                        "file_id": file["file_id"],
                        "written_on": file["written_on"],
                        **values,
                    }
                )
    return valid_records, malformed_file_ids
