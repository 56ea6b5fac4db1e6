"""Readers for stored e-mail: headers, the first HTML part, and its tables.

They run inside Spark tasks on one message at a time (see ``rowmap``) and
use only the standard library (``email``, ``html.parser``, ``unicodedata``).
"""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from email import message_from_bytes
from email.header import decode_header, make_header
from email.parser import HeaderParser
from email.utils import parsedate_to_datetime

from vitrine.operators.htmldom import Node, parse

# Whole-cell texts that a spreadsheet reader takes for a missing value.
MISSING_TOKENS = frozenset(["", "N/A", "NA", "n/a", "NaN", "nan", "NULL", "null", "None", "<NA>", "#N/A"])

_HIDDEN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_SPACE_RUNS = re.compile(r"[\r\n]+|\s{2,}")


def _decode_words(value) -> str | None:
    """A header value with MIME encoded-words decoded and folding undone."""
    if value is None:
        return None
    text = str(value)
    text = re.sub(r"\r?\n(?=[ \t])", "", text)
    try:
        return str(make_header(decode_header(text)))
    except (UnicodeError, LookupError, ValueError):
        return text


def _header_text(raw: bytes) -> str:
    end = len(raw)
    for sep in (b"\r\n\r\n", b"\n\n"):
        i = raw.find(sep)
        if i >= 0:
            end = min(end, i)
    head = raw[:end]
    try:
        return head.decode("utf-8")
    except UnicodeDecodeError:
        return head.decode("latin-1")


def read_headers(raw: bytes | None) -> dict:
    """Message-ID, sender, subject and date of one raw message.

    Header bytes are read as UTF-8 (Latin-1 when that fails); a missing
    or blank subject is null; the date becomes a UTC instant, null when
    absent or unparsable (a date without a zone is taken as UTC).
    """
    out = {"message_id": None, "sender": None, "subject": None, "sent_at": None}
    if raw is None:
        return out
    text = _header_text(bytes(raw))
    msg = HeaderParser().parsestr(text)
    mid = msg.get("Message-ID")
    out["message_id"] = _decode_words(mid).strip() if mid is not None else None
    out["sender"] = _decode_words(msg.get("From"))
    subject = _decode_words(msg.get("Subject"))
    # a blank Subject header means the message has no subject
    out["subject"] = subject if subject and subject.strip() else None
    date = msg.get("Date")
    if date is not None:
        try:
            when = parsedate_to_datetime(_decode_words(date))
            if when.tzinfo is None:
                when = when.replace(tzinfo=dt.timezone.utc)
            out["sent_at"] = when.astimezone(dt.timezone.utc)
        except (TypeError, ValueError, IndexError, OverflowError):
            out["sent_at"] = None
    return out


def read_html_body(raw: bytes | None) -> str | None:
    """The first text/html part in depth-first order, transfer encoding undone.

    Decoded by the part's declared charset, else UTF-8; bytes that do not
    decode are dropped. Null when the message has no HTML part.
    """
    if raw is None:
        return None
    msg = message_from_bytes(bytes(raw))
    for part in msg.walk():
        if part.get_content_type() != "text/html":
            continue
        payload = part.get_payload(decode=True)
        if payload is None:
            payload = b""
        charset = part.get_content_charset()
        try:
            return payload.decode(charset or "utf-8", errors="ignore")
        except LookupError:
            return payload.decode("utf-8", errors="ignore")
    return None


# ------------------------------------------------------------------ tables

def _hidden(node: Node) -> bool:
    return bool(_HIDDEN.search(node.attrs.get("style") or ""))


def _nearest(node: Node, tags: set) -> Node | None:
    anc = node.parent
    while anc is not None and anc.tag not in tags:
        anc = anc.parent
    return anc


def _span(node: Node, name: str) -> int:
    try:
        return max(int(node.attrs.get(name) or 1), 1)
    except ValueError:
        return 1


def _cell_text(cell: Node) -> str:
    text = "".join(cell.strings(skip=lambda n: n.tag == "table" or _hidden(n)))
    return _SPACE_RUNS.sub(" ", text.strip())


def _expand(rows: list[list[Node]]) -> list[list[str]]:
    """Cell texts of rows with row and column spans repeated over their positions."""
    out = []
    carried: dict[int, tuple[str, int]] = {}  # position -> (text, rows still to fill)
    for cells in rows:
        texts: list[str] = []
        pos = 0
        pending = list(cells)
        while pending or any(p >= pos for p in carried):
            if pos in carried:
                text, left = carried.pop(pos)
                texts.append(text)
                if left > 1:
                    carried[pos] = (text, left - 1)
                pos += 1
                continue
            if not pending:
                pos = min(p for p in carried if p >= pos)
                continue
            cell = pending.pop(0)
            text = _cell_text(cell)
            down = _span(cell, "rowspan")
            for _ in range(_span(cell, "colspan")):
                texts.append(text)
                if down > 1:
                    carried[pos] = (text, down - 1)
                pos += 1
        # spans that end below the last row are carried into the next row
        out.append(texts)
    while carried:
        texts = []
        nxt = {}
        for pos in sorted(carried):
            text, left = carried[pos]
            texts.append(text)
            if left > 1:
                nxt[pos] = (text, left - 1)
        out.append(texts)
        carried = nxt
    return out


def read_tables(html: str | None) -> list[dict]:
    """Data rows of every table: ``table_no``, ``row_no`` and text ``cells``.

    A row belongs to its nearest table. Rows in ``thead`` and, without a
    ``thead``, leading rows made only of ``th`` cells are headers. Spanned
    cells repeat, short rows are padded with nulls to the table's width,
    elements styled ``display:none`` are skipped with all they hold, and
    missing-value tokens become null. Other texts are in Unicode's
    compatibility normal form.
    """
    if not html:
        return []
    doc = parse(html)
    out = []
    for table_no, table in enumerate(doc.select("table")):
        if any(map(_hidden, (table, *_ancestors_within(table)))):
            continue
        heads, body, foot = [], [], []
        for tr in table.elements():
            if tr.tag != "tr" or _nearest(tr, {"table"}) is not table:
                continue
            if _hidden(tr) or any(_hidden(a) for a in _ancestors_within(tr, table)):
                continue
            cells = [c for c in tr.elements()
                     if c.tag in ("td", "th") and _nearest(c, {"tr"}) is tr and not _hidden(c)
                     and not any(_hidden(a) for a in _ancestors_within(c, tr))]
            section = _nearest(tr, {"thead", "tbody", "tfoot", "table"})
            kind = section.tag if section is not None and section is not table else "tbody"
            (heads if kind == "thead" else foot if kind == "tfoot" else body).append(cells)
        if not heads:
            while body and all(c.tag == "th" for c in body[0]):
                heads.append(body.pop(0))
        head_rows = _expand(heads)
        data_rows = _expand(body + foot)
        if not data_rows:
            continue
        width = max(len(r) for r in head_rows + data_rows)
        for row_no, texts in enumerate(data_rows):
            cells = [None if t in MISSING_TOKENS else unicodedata.normalize("NFKC", t) for t in texts]
            cells += [None] * (width - len(cells))
            out.append({"table_no": table_no, "row_no": row_no, "cells": cells})
    return out


def _ancestors_within(node: Node, top: Node | None = None):
    anc = node.parent
    while anc is not None and anc is not top:
        yield anc
        anc = anc.parent
