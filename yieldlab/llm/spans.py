"""Personal data of fixed form: e-mail and IPv4 addresses, payment card and phone numbers.

All patterns run in time linear in the text. Positions count code points; the
end is exclusive. Matches of one kind never overlap, those of two kinds may.
"""

from __future__ import annotations

import re
import string

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# IPv4, card and phone patterns lie within such a run.
_NUMERIC = re.compile(r"[+0-9][0-9 ().-]*+")
_IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in string.digits)


def _is_ip(found: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in found.split("."))


def _is_card(found: str) -> bool:
    digits = _digits(found)
    return 16 <= len(digits) <= 19 and luhn(digits)


def _is_phone(found: str) -> bool:
    return 8 <= len(_digits(found)) <= 15


def _emails(text: str) -> list[Span]:
    out, end, at = [], 0, text.find("@")
    while at >= 0:
        before = text[end:at]
        local = len(before) - len(before.rstrip(_LOCAL))
        if local and (domain := _DOMAIN.match(text, at + 1)):
            out.append(("email", at - local, domain.end()))
            end = domain.end()
        else:
            end = at + 1
        at = text.find("@", end)
    return out


def fixed_spans(text: str) -> list[Span]:
    """All matches, by kind in the order of ``KINDS`` and then by start."""
    found: dict[str, list[Span]] = {"ip": [], "card": [], "phone": []}
    for run in _NUMERIC.finditer(text):
        start, end = run.span()
        if end - start < 7:
            continue
        for kind, pattern, fits in (("ip", _IP, _is_ip), ("card", _CARD, _is_card), ("phone", _PHONE, _is_phone)):
            found[kind] += [(kind, *m.span()) for m in pattern.finditer(text, start, end) if fits(m[0])]
    return _emails(text) + found["ip"] + found["card"] + found["phone"]
