"""Find and mask secrets in texts.

Three patterns catch assigned values, access key ids and long hexadecimal
runs. Values that follow other credential words are judged by how many guesses
they would take: the cheapest way to split the value into common words, dates,
repeats, keyboard walks and brute-force characters. Common words are ranked by
how many of the scanned texts use them, so plain words in prose are cheap in any
language and are left alone.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.llm.storage import stored

# The kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
MIN_ASSIGNED, MIN_ACCESS = 6, 20
# A credential word; ahead of it a separator and the start of a value, which runs up
# to VALUE_END. The value is not consumed, as it may be the next credential word.
CONTEXT = re.compile(
    r"""(?ai:\b(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[_-]?key|credentials?|private[_-]?key|bearer))\b"""
    r"""(?=["']?(?:\s*[:=]\s*|\s+(?:is|was)\s+|\s+)["']?([^\s"'<>]{8}))""")
VALUE_END = re.compile(r"""[\s"'<>]""")
MIN_BITS = 45.0

# Words that guessers try first, most common first, then common words of prose.
COMMON_WORDS = """password admin welcome login master dragon monkey shadow sunshine princess football baseball
letmein superman batman secret hello freedom whatever trustno ninja flower hunter summer winter spring autumn
charlie jordan michael jennifer thomas jessica test guest root user default changeme access internet server
database system company love money happy lucky star king queen angel tiger eagle soccer hockey computer
the of to and in is it on by as at be or an we he if no so do up my me go us am
for that with this from have not are was you all can but his her they which one will been were has had
their would there what when who more out about said time into than them its only other some could these two may then
first any your our now such like over man even most made after also did many before must through years where much way
well down should because each just those people how too little state good very make world still own see men work long
here get both between life being under never day same another know while last might us great old year off come since
against go came right used take three himself few house use during without again place around however home small found
thought went say part once general high upon school every number order public up self able above access according
account action active add address admin allow already always among amount answer anyone anything app application apply
area art article ask author auth authentication authorization available away back base based basic become begin behind
believe below best better body book bring build business button call called care case cause center central certain
change changes check child city class clear client close code come comes command common communication community
complete computer config configuration connection consider contain contains content context control copy correct
cost country course create created credential credentials current customer daily data date decide default define
delete deliver describe described detail details develop development device different difficult directly directory
document does done during early easy economic edit effect either else email empty enable encrypted end english enough
ensure enter environment error especially event everyone everything everywhere example except exchange expect expected
experience expire expired expires explain external face fact family far feature field file files final find follow
following force form format forward free friend full function further future generate generated give given going
government group hand hard having head health hear help hidden history hold hour human idea identity important include
included includes including increase industry information ingredient input inside instead interest internal invalid
issue item itself job keep key keys kind knowledge language large later law lead learn least leave left less let letter
level library light line link list local location lock look lost low main manage management manager market matter
maximum mean means measure meeting member memory message method military million mind minimum minute missing mobile
model modern moment month morning mother move multiple music name national natural nature near necessary need needed
network new news next night nothing notice nothing object off offer office official often online open operation
operations option original others outside page paper parameter parent party pass passcode passphrase passwd past path
pattern pay per perhaps period permission person personal phone physical plan platform play please point policy political
position possible power present president press pretty previous price private probably problem problems process produce
product production program project protect protected protection provide provided provider public purpose put question
quickly quite random rather read reading ready real really reason receive received recent record recovery refresh
relationship relationships remember remove report request requests require required requirement requirements research
reset resource response responsible rest result return returned review role room rule run safe sale save school science
search second section security seem send sent separate series serious service services session set setting settings
several share shared short show side sign simple simply single site situation size social society software something
sometimes soon source space special specific standard start started statement status step stop storage store stored
story street string strong student study subject success support sure table taken talk tax team technology tell term
test text thank thanks themselves therefore thing things think though thousand throughout today together token tokens
toward town trade traditional transaction transfer true trust try turn type understand university unless until update
url usage useful user username users using usually valid validation value values various verify version via view visit
voice wait walk want war watch water weapon website week whether white whole whose why wide within woman women word words
working write writing written wrong yesterday yet young""".split()
# At most this many words are counted from the texts and sent to every task.
MAX_WORDS = 50_000
WORD_LENGTHS = (2, 20)
COUNTED_AT_ONCE = 1 << 18
_LETTERS = re.compile(r"[^\W\d_]+")
KEYBOARD_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
_NEXT_KEY = {pair: step for row in KEYBOARD_ROWS for a, b in zip(row, row[1:], strict=False)
             for pair, step in ((a + b, 1), (b + a, -1))}
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?"
                   r"|(?:0?[1-9]|[12]\d|3[01])[-/.]?(?:0?[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
LONGEST_WALK = max(map(len, KEYBOARD_ROWS))
DATE_LENGTHS = (4, 10)
MAX_UNIT = 8


def rank_words(counted: Iterable[str] = ()) -> dict[str, int]:
    """Guesses until each word is tried, in COMMON_WORDS and in ``counted``,
    both most common first."""
    ranks: dict[str, int] = {}
    for words in (COMMON_WORDS, counted):
        for i, w in enumerate(words):
            ranks[w] = min(ranks.get(w, i + 2), i + 2)
    return ranks


_RANKS = rank_words()


def _character_bits(c: str) -> float:
    return math.log2(10 if c.isdigit() else 26 if c.isascii() and c.isalpha() else 40)


def guess_bits(value: str, ranks: Mapping[str, int] = _RANKS, enough: float = math.inf) -> float:
    """log2 of the guesses that the cheapest segmentation of ``value`` takes:
    into words, dates, keyboard walks, repeats and single characters, each
    starting and ending anywhere. The empty text costs nothing. Reading ends
    where the rest can no longer bring the cost below ``enough``.

    Runs in time proportional to the length. Words, dates and walks are short;
    of a long repeat's possible starts only those are kept that no other start
    beats wherever the repeat may end.
    """
    n, lower = len(value), value.lower()
    single = list(map(_character_bits, value))
    best = [0.0] + [math.inf] * n
    walk, step = 1, 0  # length and direction of the keyboard walk that ends here
    alike = [0] * (MAX_UNIT + 1)  # how long the text has repeated what stood so many characters before
    starts: dict[tuple[int, int], list[int]] = defaultdict(list)
    for end in range(1, n + 1):
        bits = best[end - 1] + single[end - 1]
        for start in range(max(end - WORD_LENGTHS[1], 0), end - WORD_LENGTHS[0] + 1):
            if rank := ranks.get(lower[start:end]):
                # One bit for a choice of capitals.
                bits = min(bits, best[start] + math.log2(rank) + (value[start:end] != lower[start:end]))
        if value[end - 1].isdigit():
            for start in range(max(end - DATE_LENGTHS[1], 0), end - DATE_LENGTHS[0] + 1):
                if _DATE.fullmatch(value, start, end):
                    bits = min(bits, best[start] + math.log2(365 * 120))
        towards = _NEXT_KEY.get(lower[end - 2:end], 0) if end > 1 else 0
        walk, step = (walk + 1 if towards == step else 2, towards) if towards else (1, 0)
        for length in range(3, walk + 1):
            bits = min(bits, best[end - length] + math.log2(len(_NEXT_KEY)) + math.log2(length))
        for unit in range(1, min(MAX_UNIT, end - 1) + 1):
            alike[unit] = alike[unit] + 1 if value[end - 1] == value[end - 1 - unit] else 0
            if alike[unit] < unit:
                continue
            kept, latest = starts[unit, end % unit], end - 2 * unit
            while kept and kept[0] < end - unit - alike[unit]:
                kept.pop(0)
            if all(best[latest] - best[s] < math.log2((latest - s) / (2 * unit) + 1) for s in kept):
                kept.append(latest)
            bits = min(bits, sum(single[end - unit:end]) + min(best[s] + math.log2((end - s) // unit) for s in kept))
        best[end] = bits
        # No span that ends further on can start at a cheaper place.
        if bits >= enough and min(best[max(end - LONGEST_WALK, 0):end]) >= enough and not any(a >= u > 0 for u, a in enumerate(alike)):
            return bits
    return best[n]


def credential_values(text: str) -> Iterator[tuple[int, int]]:
    """``(start, end)`` of the value after every credential word. Values may
    hold further credential words, whose values then have the same end."""
    end = 0
    for m in CONTEXT.finditer(text):
        start = m.start(1)
        if start >= end:
            stop = VALUE_END.search(text, start)
            end = stop.start() if stop else len(text)
        yield start, end


def find_secrets(text: str | None, min_bits: float = MIN_BITS, ranks: Mapping[str, int] = _RANKS) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, by start and then kind. The
    three pattern kinds may overlap each other; guessed values are added only
    where no pattern has matched."""
    text = text or ""
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= MIN_ACCESS]
    found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    # The matches as disjoint runs, so that an overlap is found by binary search.
    starts, ends = [], []
    for _, a, b in sorted(found, key=lambda s: s[1]):
        if ends and a < ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            starts.append(a)
            ends.append(b)
    judged = 0
    for start, end in credential_values(text):
        before = bisect_right(starts, end - 1) - 1
        taken = before >= 0 and ends[before] > start
        # A value inside a judged one is part of it.
        if not taken and start >= judged:
            judged = end
            if guess_bits(text[start:end], ranks, min_bits) >= min_bits:
                found.append(("guess", start, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def mask(text: str | None, spans: list[tuple[str, int, int]], by: str = "[secret]") -> str | None:
    """``text`` with every run of overlapping spans replaced by ``by``."""
    if not spans:
        return text
    out, done = [], 0
    for _, start, end in spans:
        if start >= done:
            out += [text[done:start], by]
        done = max(done, end)
    return "".join([*out, text[done:]])


def count_words(docs: DataFrame, text: str = "text", most: int = MAX_WORDS) -> list[str]:
    """Up to ``most`` words that most texts use, most common first.

    Words in one text only are left out. A text does not count for the words
    in its values after credential words, so that a secret does not become a
    common word by being copied.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            kept = [(w, n) for w, n in counts.items() if WORD_LENGTHS[0] <= len(w) <= WORD_LENGTHS[1]]
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()),
                                               pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

        counts: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0):
                whole = value.as_py() or ""
                found, done = set(_LETTERS.findall(whole.lower())), 0
                for start, end in credential_values(whole):
                    if start >= done:
                        found.difference_update(_LETTERS.findall(whole[start:end].lower()))
                        done = end
                counts.update(found)
                if len(counts) >= COUNTED_AT_ONCE:
                    yield rows()
        yield rows()

    parts = docs.select(F.col(text).cast("string")).mapInArrow(run, "word string, n long")
    totals = parts.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")
    totals = stored(totals.withColumn("level", F.floor(16 * F.log2("n"))), "words")
    # Levels of about equal counts are taken whole, so that no task has to sort all words.
    cut, room = None, most
    for row in sorted(totals.groupBy("level").agg(F.count("*").alias("words")).collect(), reverse=True):
        room -= row["words"]
        if room < 0:
            break
        cut = row["level"]
    chosen = [] if cut is None else totals.where(F.col("level") >= cut).select("word", "n").collect()
    return [r["word"] for r in sorted(chosen, key=lambda r: (-r["n"], r["word"]))]


def scan_texts(docs: DataFrame, text: str = "text", min_bits: float = MIN_BITS) -> DataFrame:
    """``docs`` with ``secrets`` (an array of kind, start and end in code
    points) and ``masked_text``. Null texts have no secrets and stay null;
    columns with those names are replaced; an empty table stays empty. The
    texts are read twice: their common words are counted first."""
    docs = docs.drop("secrets", "masked_text")
    counted = count_words(docs, text)
    names, place = [*docs.columns, "secrets", "masked_text"], docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = rank_words(counted)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                texts = part.column(place).to_pylist()
                spans = [find_secrets(t, min_bits, ranks) for t in texts]
                masked = [mask(t, s) for t, s in zip(texts, spans, strict=True)]
                rows = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in row] for row in spans]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(rows, kind), pa.array(masked, pa.string())], names)

    marked = docs.withColumns({
        "secrets": F.lit(None).cast("array<struct<kind:string,start:bigint,end:bigint>>"),
        "masked_text": F.lit(None).cast("string")})
    return docs.mapInArrow(run, marked.schema)


def span_digest(spans: list[tuple[str, int, int]]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def pattern_sha256(spans: list[tuple[str, int, int]]) -> str:
    """SHA-256 of the digest of the spans that the fixed patterns found."""
    return hashlib.sha256(span_digest([s for s in spans if s[0] != "guess"]).encode()).hexdigest()
