"""Toxicity scores learned from many weak voters.

Each voter looks for one family of abusive words, one pattern, or one word or
word beginning that tells known toxic documents from clean ones. A generative label model estimates
how often each voter fires on toxic and on clean texts, finds voters that
repeat each other, and gives documents a probability of being toxic. A linear
classifier over words and voters learns from those probabilities and scores all
documents. Without known documents the voters' accuracies are read off how
often they fire together.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.llm.text_arrays import NOT_LETTERS, lower, text_slices, word_hashes, word_spans
from linkstats.sources.workspace import checkpoint_root

#: Families of abusive words in English, German, French and Spanish; each line is one voter.
WORD_VOTERS = """
idiot idiots idiotic idiota idiotas idiote idiotes
moron morons moronic
imbecile imbeciles imbécile imbéciles imbécil imbéciles
stupid stupidity stupide stupides estúpido estúpida estúpidos
dumb dumbass dumber dummkopf
fool fools foolish
loser losers versager
clown clowns
pathetic pathetically erbärmlich pathétique patético patética
worthless wertlos
disgusting disgusted widerlich ekelhaft dégoûtant asqueroso asquerosa
trash trashy garbage müll ordure basura
scum scumbag scumbags abschaum racaille escoria
vermin ungeziefer vermine alimaña
filth filthy dreckig
ugly hideous hässlich
retard retarded
cretin cretins crétin crétins cretino cretina
bastard bastards bastardo hurensohn
bitch bitches bitching
asshole assholes arschloch arschlöcher
fuck fucking fucked fucker fick
shit shitty bullshit crap scheiße scheiss merde mierda
damn damned verdammt
jerk jerks trottel depp
liar liars lügner menteur mentiroso
coward cowards feigling cobarde
parasite parasites parasit
freak freaks weirdo
pig pigs schwein cochon
connard connards connasse salaud salope
gilipollas cabrón pendejo puta
hate hatred hates hasse odio
despicable vile repulsive
subhuman untermensch
"""

#: Regular expressions over the lower-cased text; each is one voter.
PATTERN_VOTERS = (
    r"\b(shut up|get lost|drop dead|go to hell|screw you|kill yourself)\b",
    r"\byou('re| are| were)? (all )?(an? |so |such an? |just an? )?(\w+ )?(idiot|moron|fool|loser|clown|liar|scum|trash|stupid|pathetic|worthless)",
    r"\b\w[*#@$]{2,}\w*\b",
    r"!{3,}",
)

CLEAN_SHARE = 0.9
SAMPLE_ROWS = 8_000
MAX_WORDS = 800
STEM_BYTES = range(4, 11)
CLEAN_COST = 3

_FAMILIES = [line.split() for line in WORD_VOTERS.strip().splitlines()]
N_VOTERS = len(_FAMILIES) + len(PATTERN_VOTERS)


def _hash_words(words: list[str]) -> np.ndarray:
    data, ends = "".join(words).encode(), np.cumsum([len(w.encode()) for w in words])
    return word_hashes(np.frombuffer(data, np.uint8), np.concatenate([[0], ends[:-1]]), ends)


@dataclass
class LinearModel:
    """Weights by feature: the voters, words and beginnings in ``stems``, and words in ``words`` (hashes)."""

    stems: np.ndarray
    words: np.ndarray
    weights: np.ndarray
    bias: float


class Features:
    """Which voters fire and which of the given words occur in each text."""

    def __init__(self, stems: np.ndarray = np.zeros(0, np.uint64), words: np.ndarray = np.zeros(0, np.uint64)) -> None:
        table = {int(h): k for k, family in enumerate(_FAMILIES) for h in _hash_words(family)}
        for k, h in enumerate(words):
            table.setdefault(int(h), N_VOTERS + len(stems) + k)
        self.tables = [self._sorted(table), self._sorted({int(h): N_VOTERS + k for k, h in enumerate(stems)} or {0: 0})]

    @staticmethod
    def _sorted(table: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        hashes = sorted(table)
        return np.array(hashes, np.uint64), np.array([table[h] for h in hashes], np.int64)

    def find(self, texts: pa.Array) -> Iterator[tuple]:
        """Per run of rows: first row, end row, distinct (row, feature) pairs, (row, word) pairs, and those of words and beginnings."""
        for first, end, data, offsets in text_slices(texts):
            data = lower(data)
            starts, ends, first_word = word_spans(data, offsets, NOT_LETTERS)
            words = word_hashes(data, starts, ends)
            row = np.repeat(np.arange(end - first), np.diff(first_word))
            longer = [np.flatnonzero(ends - starts > n) for n in STEM_BYTES]
            at = np.concatenate(longer)
            begun = word_hashes(data, starts[at], starts[at] + np.repeat(STEM_BYTES, [len(x) for x in longer]))
            stem_row, begun = np.concatenate([row, row[at]]), np.concatenate([words, begun])
            low = pa.LargeStringArray.from_buffers(end - first, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data.tobytes()))
            pairs = []
            for of, found, (hashes, feature) in ((row, words, self.tables[0]), (stem_row, begun, self.tables[1])):
                at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
                hit = hashes[at] == found
                pairs.append((of[hit] << 32) | feature[at[hit]])
            for k, pattern in enumerate(PATTERN_VOTERS):
                matched = np.flatnonzero(np.asarray(pc.match_substring_regex(low, pattern)))
                pairs.append((matched << 32) | (len(_FAMILIES) + k))
            pairs = np.unique(np.concatenate(pairs))
            yield first, end, pairs >> 32, pairs & 0xFFFFFFFF, (row, words), (stem_row, begun)


def _vote_counter(stems: np.ndarray) -> Callable:
    """How many texts each pair of voters fires on; the pair (-1, -1) counts all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters, n, features = N_VOTERS + len(stems), 0, Features(stems)
        together = np.zeros((voters, voters))
        for batch in batches:
            for first, end, row, feature, *_ in features.find(batch["text"]):
                votes = np.zeros((end - first, voters), np.float32)
                votes[row, feature] = 1
                together += votes.T @ votes
                n += end - first
        a, b = np.nonzero(together)
        counts = np.append(together[a, b], n).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"a": pa.array(np.append(a, -1), pa.int32()), "b": pa.array(np.append(b, -1), pa.int32()), "n": counts})
    return count


def _fit_gaps(corr: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The vector whose outer product is nearest to the correlations, apart from voters that repeat each other."""
    known = np.where((others > 0) & (corr > 0.01), corr, np.nan)
    with warnings.catch_warnings():
        warnings.simplefilter("ignore", RuntimeWarning)  # voters that never fire with two others have no median
        triplets = known[:, :, None] * known[:, None, :] / known[None, :, :]
        gap = np.sqrt(np.clip(np.nan_to_num(np.nanmedian(triplets, axis=(1, 2))), 0, 1))
    for _ in range(3):
        pairs = others * (corr - np.outer(gap, gap) < 0.2)
        for _ in range(200):
            gap = 0.5 * gap + 0.5 * np.clip((pairs * corr) @ gap / np.maximum(pairs @ gap**2, 1e-9), 0, 1)
    return gap


def label_model(together: np.ndarray, n: int, toxic_share: float, gap: np.ndarray | None = None) -> tuple[np.ndarray, float]:
    """Weights and bias of the log-odds that a text is toxic, given which voters fire.

    If voters fire independently within a class, their covariance is
    share * (1 - share) * gap_j * gap_k, where a voter's gap is how much more
    often it fires on toxic texts. The gaps start from the median over triplets
    of voters and are fitted to all pairs but those whose covariance stays
    unexplained. ``gap`` gives them instead where known documents show them.
    Voters that repeat each other share weight.
    """
    rate = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.maximum(rate * (1 - rate), 1e-12))
    corr = (together / max(n, 1) - np.outer(rate, rate)) / np.outer(spread, spread)
    use = (np.diag(together) > 0).astype(float)
    others = np.outer(use, use) * (1 - np.eye(len(use)))
    scale = np.sqrt(toxic_share * (1 - toxic_share)) / spread
    gap = _fit_gaps(corr, others) if gap is None else np.clip(gap * scale, 0, 1) * use
    extra = np.maximum(corr - np.outer(gap, gap), 0) * others
    gap = gap / scale
    least = 0.5 / (n + 1)
    on_toxic = np.clip(rate + (1 - toxic_share) * gap, least, 1 - least)
    on_clean = np.clip(rate - toxic_share * gap, least, 1 - least)
    trust = use / (1 + np.where(extra >= 0.2, extra, 0).sum(1))
    absent = trust * np.log((1 - on_toxic) / (1 - on_clean))
    weights = trust * np.log(on_toxic / on_clean) - absent
    return weights, float(np.log(toxic_share / (1 - toxic_share)) + absent.sum())


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_linear(x: np.ndarray, target: np.ndarray, penalty: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities by Newton steps, over blocks of the rows of a 0/1 table."""
    penalty, weights = np.append(penalty, 1e-3), np.zeros(x.shape[1] + 1)
    for _ in range(15):
        slope, curve = penalty * weights, np.diag(penalty)
        for first in range(0, len(x), 1000):
            part = x[first : first + 1000]
            part = np.column_stack([part, np.ones(len(part))])
            p = _sigmoid(part @ weights)
            slope += part.T @ (p - target[first : first + 1000])
            curve += (part * (p * (1 - p) + 1e-6)[:, None]).T @ part
        step = np.linalg.solve(curve, slope)
        weights = weights - step
        if np.abs(step).max() < 1e-4:
            break
    return weights[:-1], float(weights[-1])


def _lists(row: np.ndarray, value: np.ndarray, n_rows: int) -> pa.Array:
    """The distinct values of each row as a list column."""
    order = np.lexsort((value, row))
    row, value = row[order], value[order].astype(np.int64)
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row[new], np.arange(n_rows + 1)).astype(np.int32)), pa.array(value[new]))


def _list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    features = Features()
    for batch in batches:
        for first, end, row, feature, words, stems in features.find(batch["text"]):
            lists = [_lists(*pairs, end - first) for pairs in ((row, feature), words, stems)]
            yield pa.RecordBatch.from_arrays([batch["toxic"].slice(first, end - first), *lists], ["toxic", "voters", "words", "stems"])


def _held(rows: DataFrame, name: str, columns: np.ndarray) -> np.ndarray:
    """Which row's list ``name`` holds which of the sorted ``columns``; rows come in order, as one bit for each column."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = pc.list_flatten(batch[name]).to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch[name]).to_numpy(zero_copy_only=False))
            at = np.minimum(np.searchsorted(columns, value), len(columns) - 1)
            hit = columns[at] == value
            table = np.zeros((batch.num_rows, len(columns)), bool)
            table[row[hit], at[hit]] = True
            bits = [b.tobytes() for b in np.packbits(table, axis=1)]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(bits, pa.binary())], ["row", "bits"])

    if not len(columns):
        return np.zeros((rows.count(), 0), bool)
    found = rows.select("row", name).mapInArrow(pack, "row bigint, bits binary").toArrow().sort_by("row")
    bits = np.frombuffer(b"".join(found["bits"].to_pylist()), np.uint8).reshape(found.num_rows, (len(columns) + 7) // 8)
    return np.unpackbits(bits, axis=1, count=len(columns)).astype(bool)


def _evidence(bad: np.ndarray, good: np.ndarray, share: float) -> np.ndarray:
    """How surely what fires on so many toxic and clean texts prefers toxic ones: chance does so with probability below exp(-evidence)."""
    n = np.maximum(bad + good, 1)
    found = bad * np.log(np.maximum(bad, 1) / n / share) + good * np.log(np.maximum(good, 1) / n / (1 - share))
    return np.where(bad > share * n, found, 0.0)


def _telling_stems(rows: DataFrame, toxic: np.ndarray, votes: np.ndarray) -> np.ndarray:
    """Words and word beginnings that tell known toxic texts from clean ones where no other voter does.

    Those count whose evidence is more than the best of so many candidates has
    by chance. Spark counts all candidates, and only those that pass come to
    the driver. They are taken by how many more toxic texts each one adds, less
    ``CLEAN_COST`` for a clean one, as long as that is a gain.
    """
    bad, good = toxic == 1, toxic == 0
    if not bad.any() or not good.any():
        return np.zeros(0, np.int64)
    stems = rows.where("toxic in (0, 1)").select("toxic", "voters", F.explode("stems").alias("stem"))
    enough = float(np.log(stems.where("toxic = 1").select("stem").distinct().count() + 1) + 2)
    telling = np.flatnonzero(_evidence(votes[bad].sum(0), votes[good].sum(0), bad.sum() / (bad | good).sum()) > enough)
    left = (bad | good) & ~votes[:, telling].any(1)
    if not (left & bad).any():
        return np.zeros(0, np.int64)
    share = float(min((left & bad).sum() / left.sum(), 0.999))
    open_to_more = ~F.arrays_overlap("voters", F.lit(telling.tolist()).cast("array<bigint>"))
    counts = stems.where(open_to_more).groupBy("stem").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).where("bad >= 3")
    clean = F.col("n") - F.col("bad")
    evidence = F.col("bad") * F.log(F.col("bad") / F.col("n") / share) + clean * F.log(F.greatest(clean, F.lit(1)) / F.col("n") / (1 - share))
    sure = counts.where((F.col("bad") > share * F.col("n")) & (evidence > enough)).select("stem").orderBy("stem").toArrow()["stem"].to_numpy()
    row, at = np.nonzero(_held(rows, "stems", sure))
    chosen = []
    while True:
        keep = left[row]
        row, at = row[keep], at[keep]
        gain = np.bincount(at[bad[row]], minlength=len(sure)) - CLEAN_COST * np.bincount(at[good[row]], minlength=len(sure))
        if not len(gain) or gain.max() <= 0:
            return np.sort(sure[chosen]) if chosen else np.zeros(0, np.int64)
        chosen.append(int(np.argmax(gain)))
        left[row[at == chosen[-1]]] = False


def fit_toxicity(
    texts: DataFrame, toxic_share: float = 1 - CLEAN_SHARE, text_col: str = "text", known: DataFrame | None = None, max_words: int = MAX_WORDS
) -> LinearModel:
    """Learn from texts. ``toxic_share`` is the expected share of toxic ones.

    The label model counts votes over all texts. The classifier is fitted on
    about ``SAMPLE_ROWS`` documents chosen by hash, and on the ``max_words``
    most common words of those besides the voters. ``known`` (text, toxic 0
    or 1) may give documents whose label is known; they are then the sample,
    yield words and word beginnings as further voters, and their label counts
    as one more voter that is nearly always right. Words and beginnings of the
    sample stay in Spark; the driver gets one bit per document and feature.
    """
    texts = texts.select(F.col(text_col).alias("text"), F.lit(-1).alias("toxic"))
    if known is None:
        share = int(1e6 * min(1.0, SAMPLE_ROWS / max(texts.count(), 1)))
        known = texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share)
    sample = known.select("text", F.col("toxic").cast("int").alias("toxic"))
    sample = sample.mapInArrow(_list_words, "toxic int, voters array<bigint>, words array<bigint>, stems array<bigint>")
    checkpoint_root(texts.sparkSession)
    rows = sample.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    toxic = rows.select("row", "toxic").toArrow().sort_by("row")["toxic"].to_numpy()
    votes = _held(rows, "voters", np.arange(N_VOTERS))
    stems = _telling_stems(rows, toxic, votes)

    found = texts.mapInArrow(_vote_counter(stems.astype(np.uint64)), "a int, b int, n bigint").groupBy("a", "b").agg(F.sum("n").alias("n"))
    n, together = 0, np.zeros((N_VOTERS + len(stems),) * 2)
    for r in found.collect():  # one row per pair of voters, whatever the input
        if r.a < 0:
            n = r.n
        else:
            together[r.a, r.b] = r.n
    x = np.hstack([votes, _held(rows, "stems", stems)])
    gap = None
    if (toxic == 1).any() and (toxic == 0).any():
        gap = x[toxic == 1].mean(0) - x[toxic == 0].mean(0)
    vote_weights, vote_bias = label_model(together, n, min(max(toxic_share, 0.001), 0.999), gap)
    if not len(toxic):
        return LinearModel(np.zeros(0, np.uint64), np.zeros(0, np.uint64), vote_weights, vote_bias)
    listed = F.lit(Features().tables[0][0].astype(np.int64).tolist()).cast("array<bigint>")
    counts = rows.select(F.explode(F.array_except("words", listed)).alias("word")).groupBy("word").count()
    common = counts.where(F.col("count") >= max(5, 0.01 * len(toxic))).orderBy(F.desc("count"), "word").limit(max_words)
    words = np.sort(common.select("word").toArrow()["word"].to_numpy())
    label_vote = np.where(toxic == 1, 6.0, np.where(toxic == 0, -6.0, 0.0))
    target = _sigmoid(x @ vote_weights + vote_bias + label_vote)
    weights, bias = fit_linear(np.hstack([x, _held(rows, "words", words)]), target, np.repeat([0.1, 30.0], [x.shape[1], len(words)]))
    return LinearModel(stems.astype(np.uint64), words.astype(np.uint64), weights, bias)


def _scorer(model: LinearModel, drop_from: float | None) -> Callable:
    """With ``drop_from``, rows of a lower score pass unchanged; else id and score of all rows."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(model.stems, model.words)
        for batch in batches:
            for first, end, row, feature, *_ in features.find(batch["text"]):
                found = _sigmoid(np.bincount(row, model.weights[feature], end - first) + model.bias)
                part = batch.slice(first, end - first)
                if drop_from is None:
                    yield pa.RecordBatch.from_arrays([part["id"], pa.array(found)], ["id", "score"])
                else:
                    yield part.filter(pa.array(found < drop_from))
    return score


def score_toxicity(docs: DataFrame, model: LinearModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and score (0 to 1, higher is more toxic) of every row.

    Null texts are empty and score like a text without words. Repeated rows
    get equal scores; ids may be null; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_scorer(model, None), f"id {kind}, score double").withColumnRenamed("id", id_col)


def drop_toxic(docs: DataFrame, model: LinearModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows that score below ``threshold``, all columns unchanged."""
    names = [f"c{i}" if name != text_col else "text" for i, name in enumerate(docs.columns)]
    rows = docs.toDF(*names)
    return rows.mapInArrow(_scorer(model, threshold), rows.schema).toDF(*docs.columns)


HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 0"


def fit_on_tables(docs: DataFrame, labels: DataFrame) -> LinearModel:
    """A model from the documents that are not held out, and the labels of about ``SAMPLE_ROWS`` of them."""
    labels = labels.where(f"not ({HELD_OUT}) and toxic in (0, 1)").select(F.col("doc_id").alias("of"), "toxic")
    n, share = labels.agg(F.count("*"), F.avg("toxic")).first()
    texts = docs.where(f"not ({HELD_OUT})")
    if not n:
        return fit_toxicity(texts)
    part = int(1e6 * min(1.0, SAMPLE_ROWS / n))
    chosen = labels.where(F.pmod(F.xxhash64(F.lit(3), "of"), F.lit(1_000_000)) < part).limit(2 * SAMPLE_ROWS)
    known = texts.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("of"))
    return fit_toxicity(texts, share, known=known)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of all ``documents``, learned without the fifth whose id's checksum holds it out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scores = score_toxicity(docs, fit_on_tables(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return scores.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
