"""Finding personal data by anchors.

An Aho-Corasick automaton finds the places worth looking at: at-signs, schemes,
plus signs, digits and words that announce an identifier.  Small parsers then
widen each place to the whole email address, IP address, card number, phone
number, address with a login or account number, and check it.  Each parser goes
on after what it has read, so time is linear in the text.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from starmart.llm.spans import SPANS
from starmart.llm.text_map import map_texts

# Kinds in the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone", "login", "account")
# Words that announce an account or identity number.
CUES = ("account", "acct", "iban", "passport", "ssn", "tax id", "konto", "compte", "cuenta")

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
LOCAL_PART = frozenset(LETTERS + "0123456789._%+-")
DIGITS = re.compile(r"[0-9]+")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"://[^\s/?#@]+@[^\s/?#@]+")
ACCOUNT = re.compile(r"(?:[ ]?(?:no|nr|number)\b)?[.:#= ]{1,4}([A-Z]{0,2}[0-9](?:[ -]?[A-Z0-9]){5,32})(?![A-Za-z0-9])", re.IGNORECASE)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    double = [2 * int(d) - 9 * (d > "4") for d in digits[-2::-2]]
    return (sum(double) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(filter("0123456789".__contains__, text))


def _valid_ip(text: str) -> bool:
    return all(len(part := p.lstrip("0")) < 4 and int(part or 0) <= 255 for p in text.split("."))


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for anchor, parser in [("@", "email"), ("://", "login"), ("+", "phone"), *((d, "digit") for d in "0123456789"), *((c, "account") for c in CUES)]:
        found.add_word(anchor, parser)
    found.make_automaton()
    return found


def _lower(text: str) -> str:
    """Lower case of the same length, so that positions stay."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def find_personal_data(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data, by start, then in the order of ``KINDS``."""
    found: list[tuple[str, int, int]] = []
    done = dict.fromkeys(KINDS, 0)  # by kind: the end of what its parser has read

    def read(kind: str, start: int, match: re.Match | None, valid) -> None:
        if match:
            done[kind] = match.end()
            if valid(text[start : match.end()]):
                found.append((kind, start, match.end()))

    for last, parser in anchors().iter(_lower(text)):
        if parser == "email":
            start = last
            while start > done["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < last:
                read("email", start, DOMAIN.match(text, last), bool)
        elif parser == "digit":
            # The first digit of a run is where numbers start.
            if last >= done["card"] and (match := CARD.match(text, last)):
                read("card", last, match, lambda t: 14 <= len(d := _digits(t)) <= 19 and luhn(d))
            if last >= done["ip"]:
                read("ip", last, match := IP.match(text, last), _valid_ip)
                if not match:  # nor can a later digit of this run start one
                    done["ip"] = DIGITS.match(text, last).end()
        elif parser == "phone":
            if last >= done["phone"]:
                read("phone", last, PHONE.match(text, last), lambda t: 10 <= len(_digits(t)) <= 15)
        elif parser == "login":
            if last >= done["login"] and (match := LOGIN.match(text, last - 2)):
                read("login", last + 1, match, bool)
        elif last >= done["account"] and (match := ACCOUNT.match(text, last + 1)):
            read("account", match.start(1), match, lambda t: len(_digits(t)) >= 6)
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_personal_data(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and ``spans``, all personal data of each whole text.

    A NULL or empty text has no spans.
    """

    def run(texts: list[str]) -> tuple[list]:
        return ([[{"kind": k, "start": a, "end": b} for k, a, b in find_personal_data(t)] for t in texts],)

    return map_texts(docs, run, T.StructType([T.StructField("spans", SPANS)]), text, keep)
