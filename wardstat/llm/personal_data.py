"""Personal data in whole texts, found also where it is disguised, with offsets into the original.

Plain identifiers are matched on the text as it stands. For disguised ones, small transducers rewrite
the text: look-alike characters become ASCII, spelled-out digits become digits, and forms such as
``name (at) host dot com`` become ``name@host.com``. Each rewritten character keeps the range it came
from, so a match on the rewritten text maps back to the characters of the original.

A missing or empty text has no spans. Repeated rows get equal results.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of identifiers, in the order that breaks ties between spans with equal starts.
KINDS = ("email", "ip", "card", "phone")
SPAN_TYPE = "array<struct<kind:string,start:int,end:int,disguised:boolean>>"

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

DIGIT_WORDS = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
}
#: Cyrillic and Greek letters that look like the ASCII letter below them.
LOOK_ALIKES = str.maketrans(
    "авеікмнорсТтухјѕԁАВЕІКМНОРСУХЈЅαιοερτυνκΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "abeikmhopcTtyxjsdABEIKMHOPCYXJSaioeptuvkABEZHIKMNOPTYX",
)
LOOK_ALIKES |= {0xFF01 + i: chr(0x21 + i) for i in range(94)}  # full-width forms of ASCII
LOOK_ALIKES |= {start + i: str(i) for start in (0x0660, 0x06F0, 0x0966) for i in range(10)}  # other digits

_LOOKS_ALIKE = re.compile("[" + "".join(map(re.escape, map(chr, LOOK_ALIKES))) + "]")
_DIGIT = "(?:" + "|".join(DIGIT_WORDS) + ")"
_SPELLED = re.compile(rf"(?i)(?<![a-z]){_DIGIT}(?:[ ,.-]{{1,2}}(?:{_DIGIT}(?![a-z])|[0-9]+)){{3,}}")
_SPELLED_PART = re.compile(rf"(?i){_DIGIT}|[0-9]+")
#: Fewer spelled digits; they count next to a plus sign or to digits.
_SHORT = re.compile(rf"(?i)(?<![a-z]){_DIGIT}(?:[ ,.-]{{1,2}}{_DIGIT})*(?![a-z])")
_NUMBER_BEFORE = re.compile(r"[0-9+][ .-]?$")
_NUMBER_AFTER = re.compile(r"[ .-]?[0-9]")
_SIGN_IN_BRACKETS = re.compile(r"(?i)\s?[\[({<]\s?(at|dot)\s?[\])}>]\s?")
#: Endings that tell a spoken address from a sentence with the words "at" and "dot".
ENDINGS = "|".join((
    "com org net edu gov mil int arpa info biz name pro aero asia cat coop jobs mobi museum post tel travel xxx "
    "academy agency app art bank blog cloud club company design dev digital email expert global group health "
    "live media network news online page shop site solutions space store studio systems tech today top website "
    "wiki work world xyz zone "
    "ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bw by bz "
    "ca cc cd cf cg ch ci ck cl cm cn co cr cu cv cw cx cy cz de dj dk dm do dz ec ee eg er es et eu fi fj fk "
    "fm fo fr ga gb gd ge gf gg gh gi gl gm gn gp gq gr gs gt gu gw gy hk hm hn hr ht hu id ie il im in io iq "
    "ir is it je jm jo jp ke kg kh ki km kn kp kr kw ky kz la lb lc li lk lr ls lt lu lv ly ma mc md me mg mh "
    "mk ml mm mn mo mp mq mr ms mt mu mv mw mx my mz na nc ne nf ng ni nl no np nr nu nz om pa pe pf pg ph pk "
    "pl pm pn pr ps pt pw py qa re ro rs ru rw sa sb sc sd se sg sh si sk sl sm sn so sr ss st su sv sx sy sz "
    "tc td tf tg th tj tk tl tm tn to tr tt tv tw tz ua ug uk us uy uz va vc ve vg vi vn vu wf ws ye yt za zm "
    "zw "
).split())
#: "look at the dot in the middle" is no address.
_SENTENCE = re.compile(r"(?i)(?:the|an?|this|that|each|every|one) dot (?:am|as|at|be|by|do|in|is|it|me|my|no|so|to|us|work|top|today)\b")
#: Words joined by "dot", read once from the first to the last.
_CHAIN = re.compile(r"(?i)(?<![a-z0-9-])[a-z0-9-]++(?: dot [a-z0-9-]++)+")
_LINK = re.compile(r"(?i) dot ")
_ENDING = re.compile(rf"(?i)(?:{ENDINGS})\b")


def _bare_signs(text: str) -> list[tuple[int, int, str]]:
    """Edits for bare words "at" and "dot" where the text around them has the form of an address."""
    edits = []
    for chain in _CHAIN.finditer(text):
        links = list(_LINK.finditer(text, *chain.span()))
        while links and not _ENDING.match(text, links[-1].end()):
            links.pop()
        if not links:
            continue
        edits += [(*m.span(), ".") for m in links if text[m.start() - 1] != "-"]
        at = chain.start() - 4
        if at > 0 and text[at : at + 4].lower() == " at " and text[at - 1].isascii() and text[at - 1].isalnum() and not _SENTENCE.match(text, at + 4):
            edits.append((at, at + 4, "@"))
    return edits


class _Ranges:
    """Ranges of a text, to look up how far those reach that start before a place."""

    def __init__(self, ranges: list[tuple[int, int]]) -> None:
        ranges = sorted(ranges)
        self.starts = [start for start, _ in ranges]
        self.reach = [-1, *accumulate((end for _, end in ranges), max)]

    def before(self, place: int) -> int:
        """The greatest end of the ranges that start before ``place``; -1 if there are none."""
        return self.reach[bisect_left(self.starts, place)]


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of identifiers written plainly; those of one kind do not overlap."""
    found = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, "email", domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), "ip", m.end()))
    for m in _CARD.finditer(text):
        if 14 <= m.end() - m.start() <= 37:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append((m.start(), "card", m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((m.start(), "phone", m.end()))
    return found


def _rewrites(text: str) -> list[tuple[int, int, str]]:
    """(start, end, replacement) of disguised signs and digits, in order and apart from each other."""
    edits = []
    lower = text.lower()
    if "dot" in lower or "at" in lower:
        edits += [(*m.span(), "@" if m[1].lower() == "at" else ".") for m in _SIGN_IN_BRACKETS.finditer(text)]
        if " dot " in lower:
            edits += _bare_signs(text)
    runs = []
    for run in _SPELLED.finditer(text):
        runs.append(run.span())
        parts = list(_SPELLED_PART.finditer(text, *run.span()))
        ends = [p.start() for p in parts[1:]] + [run.end()]
        edits += [(p.start(), end, DIGIT_WORDS.get(p[0].lower(), p[0])) for p, end in zip(parts, ends)]
    short = [m for m in _SHORT.finditer(text) if _NUMBER_BEFORE.search(text[max(0, m.start() - 2) : m.start()]) or _NUMBER_AFTER.match(text, m.end())]
    if short:  # a number that is complete without them takes no more digits
        taken = _Ranges(runs + [(start - 1, end + 1) for start, _, end in plain_spans(text)])
        for run in short:
            if taken.before(run.end()) < run.start():
                parts = list(_SPELLED_PART.finditer(text, *run.span()))
                ends = [p.start() for p in parts[1:]] + [run.end()]
                edits += [(p.start(), end, DIGIT_WORDS[p[0].lower()]) for p, end in zip(parts, ends)]
    edits.sort()
    apart, last = [], 0
    for edit in edits:
        if edit[0] >= last:
            apart.append(edit)
            last = edit[1]
    return apart


def disguised_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) in ``text`` of identifiers that show only once disguises are undone."""
    plain = text if text.isascii() or not _LOOKS_ALIKE.search(text) else text.translate(LOOK_ALIKES)
    edits = _rewrites(plain)
    if not edits:
        return plain_spans(plain) if plain is not text else []
    pieces, news, olds, position, last = [], [0], [0], 0, 0
    for start, end, new in edits:  # offsets shift only at edits, so their edges are all that is kept
        pieces += [plain[last:start], new]
        position += start - last
        news += [position, position + len(new)]
        olds += [start, end]
        position, last = position + len(new), end
    pieces.append(plain[last:])

    def origin(offset: int) -> int:
        i = bisect_right(news, offset) - 1
        return olds[i] + offset - news[i] if i % 2 == 0 else olds[i]

    def origin_end(offset: int) -> int:
        i = bisect_right(news, offset - 1) - 1
        return olds[i] + offset - news[i] if i % 2 == 0 else olds[i + 1]

    return [(origin(start), kind, origin_end(end)) for start, kind, end in plain_spans("".join(pieces))]


def spans_of(text: str | None) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, disguised) by start and kind; a disguised one must reach beyond the plain ones."""
    if not text:
        return []
    plain = plain_spans(text)
    found = [(start, KINDS.index(kind), end, False) for start, kind, end in plain]
    known = _Ranges([(start, end) for start, _, end in plain])
    for start, kind, end in disguised_spans(text):
        if known.before(start + 1) < end:
            found.append((start, KINDS.index(kind), end, True))
    return [(KINDS[kind], start, end, disguised) for start, kind, end, disguised in sorted(found)]


def personal_data(text: Column) -> Column:
    """Spans of personal data in a text column: kind, start and end (exclusive) in characters, disguised."""
    return F.udf(spans_of, SPAN_TYPE, useArrow=True)(text)


def find_personal_data(documents: DataFrame, text: str = "text", into: str = "spans") -> DataFrame:
    """``documents`` with the spans of each row's whole text in column ``into`` (replaced if present)."""
    return documents.withColumn(into, personal_data(F.col(text)))


def digest(documents: DataFrame) -> DataFrame:
    """Per document: counts of plain identifiers, a hash of their spans, and all spans as text."""
    found = find_personal_data(documents.select("doc_id", "text")).select("doc_id", "spans")
    plain = F.filter("spans", lambda s: ~s["disguised"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(number, KINDS),
        F.sha2(listed(plain), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
