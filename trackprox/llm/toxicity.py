"""Toxicity scores from a weighted finite-state grammar over clauses.

Each word of a clause has a class: an insult (a short list, and what labelled texts add to it), a
hint (a word that toxic texts hold more often than others), a wish to do something, a harm, a person, a negation, or a verb of saying. Transducers read the classes
in word order: one turns wish, harm and person into a threat, the next marks insults aimed at a
person, and two more mark attacks that are denied or reported. Composed, they are one machine, which
writes the attacks of a text. What each kind of attack and mark adds to the score is learned from
labelled texts, starting from set values, so that kinds no label tells of count as well.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Hashable, Iterator
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackprox.llm.text_bytes import slices, with_columns
from trackprox.plans.materialize import keep

#: Word classes in English, German, French and Spanish.
CLASSES = {
    "insult": "idiot moron stupid loser scum bastard arschloch dummkopf trottel abschaum connard "
              "salaud imbécile crétin idiota imbécil estúpido cabrón",
    "wish": "will shall gonna going i'll we'll werde werden vais allons voy vamos",
    "harm": "kill hurt murder stab shoot strangle beat töten umbringen schlagen verletzen erstechen "
            "tuer frapper blesser poignarder matar golpear herir apuñalar",
    "person": "you your you're he she they du ihr er sie tu vous il elle ils tú usted él ella",
    # Forms that can only be the object of a sentence, and so may stand before the wish.
    "object": "him them dich euch ihn te toi ti",
    "negation": "not never no isn't aren't don't won't nicht kein keine nie pas jamais nunca",
    "report": "said says called quote quoted sagte nannte dit appelé dijo llamó",
    "turn": ", : but sondern aber mais sino pero",
}
#: What an attack and its marks add to the log-odds, before labels are seen. Each doubling of a text's
#: length does as well, since long texts hold more hints by chance.
PARTS = {"insult": 6.0, "hint": 1.5, "threat": 8.0, "aimed": 1.0, "denied": -6.0, "reported": -3.0,
         "length": 0.0}
#: How many labelled texts weigh as much as those values.
TRUST = 5.0
#: A mark reaches over this many words.
REACH = 4
#: Of more labelled texts, this many are learned from.
SAMPLE = 20_000
#: Each kind of attack counts up to this often in a text.
OFTEN = 5
#: Labelled texts teach begins of words of this many letters, or whole words (with a space after them).
SHORTEST, LONGEST = 4, 8
#: A begin is an insult if this share of its uses is in toxic texts, and a hint from half of them.
SURE = 0.95

_TOKEN = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)?|[,:.;!?]")
_ENDS = ".;!?"
ATTACKS = ("insult", "hint", "threat")

State = Hashable
Transducer = Callable[[State, str], tuple[State, str]]


def threats(seen: frozenset, word: str) -> tuple[frozenset, str]:
    """A wish, then a harm, and a person after the wish or an object anywhere, make a threat."""
    if word == "end":
        return frozenset(), word
    if word in ("wish", "object") or word in ("harm", "person") and "wish" in seen:
        seen |= {"object" if word == "person" else word}
        if seen >= {"wish", "harm", "object"}:
            return frozenset({"wish"}), "threat"
    return seen, word


def _near(cause: tuple[str, ...], stops: tuple[str, ...], attacks: tuple[str, ...], mark: str,
          reach: int | None = REACH) -> Transducer:
    """Marks attacks that follow a word of class ``cause`` by at most ``reach`` words (None: anywhere
    later), with no word of ``stops`` between them."""
    def step(left: int, word: str) -> tuple[int, str]:
        kind = word.split()[-1]
        out = f"{mark} {word}" if left and kind in attacks else word
        if kind in cause:
            return reach or 1, out
        return (0 if kind in stops else left if reach is None else max(0, left - 1)), out
    return step


GRAMMAR: tuple[tuple[Transducer, State], ...] = (
    (threats, frozenset()),
    (_near(("person", "object"), ("end",), ("insult",), "aimed"), 0),
    (_near(("negation",), ("end", "turn"), ("insult", "threat"), "denied"), 0),
    (_near(("report",), ("end",), ("insult", "threat"), "reported", None), 0),
)


def compose(grammar: tuple[tuple[Transducer, State], ...] = GRAMMAR) -> list[dict[str, tuple[int, str]]]:
    """One machine that does what the transducers do when each reads what the one before wrote: for
    each state (the first is the start) and word class, the next state and what is written."""
    start = tuple(s for _, s in grammar)
    number, moves = {start: 0}, []
    for states in (found := [start]):
        moves.append({})
        for word in [*CLASSES, "hint", "other", "end"]:
            after, out = [], word
            for (step, _), state in zip(grammar, states):
                state, out = step(state, out)
                after.append(state)
            if tuple(after) not in number:
                number[tuple(after)] = len(found)
                found.append(tuple(after))
            moves[-1][word] = number[tuple(after)], out
    return moves


class Grammar(NamedTuple):
    """Begins of words that labelled texts add, with their classes, the log-odds of a text without
    attacks, and what each part adds to them."""

    begins: dict[str, str]
    base: float
    weights: tuple[float, ...]


def _first_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word of a text once, with a hash of what stands around its first use."""
    for batch in slices(batches, "text"):
        rows = []
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            text, uses = text.lower(), {}
            for m in _TOKEN.finditer(text):
                if len(m[0]) >= SHORTEST and m[0] not in uses:
                    uses[m[0]] = crc32(text[max(0, m.start() - 20):m.end() + 20].encode())
            rows += [(w, around, toxic) for w, around in uses.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.string(), pa.int64(), pa.int32()))],
            ["word", "around", "toxic"])


def learn_begins(labelled: DataFrame) -> dict[str, str]:
    """Begins of words that occur in toxic texts far more often than chance would have it. Uses with the
    same text around them count once, so that copies of a text don't make its words look like insults."""
    n, bad = labelled.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < bad < n:
        return {}
    words = (labelled.mapInArrow(_first_uses, "word string, around long, toxic int")
             .groupBy("word", "around").agg(F.max("toxic").alias("toxic"))
             .groupBy("word").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("all")))
    begins = F.expr(f"""concat(transform(sequence({SHORTEST}, {LONGEST}),
        k -> if(k <= length(word), substr(word, 1, k), null)), array(concat(word, ' ')))""")
    share = F.col("bad") / F.col("all")
    # How unlikely so many toxic texts are, in nats, if the word had nothing to do with it.
    evidence = F.col("bad") * F.log(share * n / bad)
    found = (words.select(F.explode(begins).alias("begin"), "bad", "all").filter("begin is not null")
                  .groupBy("begin").agg(F.sum("bad").alias("bad"), F.sum("all").alias("all"))
                  .filter((share >= 0.5) & (evidence >= 12))
                  .select("begin", share.alias("share"), evidence.alias("evidence"))
                  .orderBy(F.desc("evidence"), F.desc(F.length(F.rtrim("begin"))), "begin").collect())
    # Of begins that contain each other, the one with the most evidence; of equals, the longest.
    chosen: dict[str, str] = {}
    inner: set[str] = set()
    for row in found:
        parts = {row["begin"][:k] for k in range(SHORTEST, len(row["begin"]) + 1)}
        if row["begin"] not in inner and not parts & chosen.keys():
            chosen[row["begin"]] = "insult" if row["share"] >= SURE else "hint"
            inner |= parts
    return chosen


def _matcher(begins: dict[str, str]):
    """Adds ``matched``: how often each of PARTS occurs in the attacks of a text."""
    classes = {w: c for c, words in CLASSES.items() for w in words.split()} | dict.fromkeys(_ENDS, "end")

    def class_of(word: str) -> str:
        parts = [f"{word} ", *(word[:k] for k in range(SHORTEST, min(LONGEST, len(word)) + 1))]
        return classes.get(word) or next((begins[p] for p in parts if p in begins), "other")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moves, known, sources = compose(), lru_cache(1 << 16)(class_of), {"insult", "hint", "harm"}

        def attacks(text: str) -> list[int]:
            found, length = {}, 0
            for line in text.lower().replace("’", "'").split("\n"):
                words = list(map(known, _TOKEN.findall(line)))
                length += len(words)
                if sources.isdisjoint(words):
                    continue
                state = 0
                for word in words:
                    state, out = moves[state][word]
                    if out.endswith(ATTACKS):
                        found[out] = min(OFTEN, found.get(out, 0) + 1)
            return [sum(n for kind, n in found.items() if part in kind.split())
                    for part in PARTS if part != "length"] + [length.bit_length()]

        for batch in slices(batches, "text"):
            found = [attacks(t.as_py() or "") for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int32()))],
                                             [*batch.schema.names, "matched"])

    return run


def _with_matches(df: DataFrame, begins: dict[str, str]) -> DataFrame:
    df = df.drop("matched")
    return df.mapInArrow(_matcher(begins), with_columns(df, "matched array<int>"))


def labelled_texts(documents: DataFrame, labels: DataFrame, at_most: int = SAMPLE) -> DataFrame:
    """The texts that ``labels`` (doc_id, toxic) tell of; of more than ``at_most``, those whose ids
    have the smallest hashes. So few ids can be sent to all tasks, and no other text is moved."""
    chosen = labels.select("doc_id", "toxic").dropna().orderBy(
        F.xxhash64("doc_id"), "doc_id", "toxic").limit(at_most)
    return keep(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                .select("text", "toxic"))


def learn(labelled: DataFrame) -> Grammar:
    """Fit on ``labelled`` (text, toxic 0 or 1); rows with a null are skipped. Unless both labels
    occur, no words are added and the parts keep their set values."""
    labelled = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).dropna()
    begins = learn_begins(labelled)
    rows = (_with_matches(labelled, begins).groupBy("matched")
            .agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("all")).collect())
    x = np.array([[1, *r["matched"]] for r in rows], float).reshape(-1, 1 + len(PARTS))
    bad, n = (np.array([r[c] for r in rows], float) for c in ("bad", "all"))
    # Newton's steps to the likeliest weights, with the set values as normal priors.
    start = np.array([-3.0, *PARTS.values()])
    trust = np.diag([0.1] + [TRUST] * len(PARTS))
    # One label alone tells how common it is, but not by what texts differ.
    told = len(start) if 0 < bad.sum() < n.sum() else 1
    w = start.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (bad - n * p) - trust @ (w - start)
        bend = (x.T * (n * p * (1 - p))) @ x + trust
        w[:told] += np.clip(np.linalg.solve(bend[:told, :told], slope[:told]), -1, 1)
    return Grammar(begins, float(w[0]), tuple(map(float, w[1:])))


def score(documents: DataFrame, grammar: Grammar) -> DataFrame:
    """``documents`` with ``matched``, how often each of PARTS occurs in each whole ``text``, and ``score`` (0 to 1, higher: more likely toxic). Null and empty
    texts have no attacks. Other columns stay, but for former ones of these names."""
    odds = F.lit(grammar.base)
    for k, weight in enumerate(grammar.weights):
        odds += F.get("matched", F.lit(k)) * weight
    return _with_matches(documents.drop("score"), grammar.begins).withColumn(
        "score", 1 / (1 + F.exp(-odds)))
