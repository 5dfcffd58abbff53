"""How the tokens of two vocabularies correspond, counted over a whole corpus.

Both tokenizers cut the same bytes. Wherever cuts of both coincide a group ends, and
two tokens are linked if they share a byte. How often a pair of ids is linked is
counted outside memory:

1. Every task writes its links as compressed sorted runs, one for each radix of the
   second vocabulary's id, with the documents they came from.
2. A k-way heap merge of the runs counts each pair. Runs are sorted by the second
   vocabulary's id first, so all partners of an id lie together and the highest count
   is known when the id ends.
3. The runs are streamed once more, and what the counts say about each link returns
   to its document.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflux.llm.common import checkpointed, id_texts
from starflux.llm.tokens import ranks, token_ids
from starflux.sources.tables import read_table

PIECES = "piece_bpe_32k.model"
RADIX, RUNS_PER_MERGE = 16, 64

_BLOCK = 1 << 21
_BLANK = "\u2581"
_LOW = (1 << 32) - 1


@lru_cache(maxsize=2)
def _pieces(folder: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """The second tokenizer and the bytes of its tokens."""
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return model, [bytes([int(n[1:-1], 16)]) if model.is_byte(i) else n.replace(_BLANK, " ").encode()
                   for i, n in enumerate(names)]


@lru_cache(maxsize=2)
def _tables(folder: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte lengths of the tokens of both vocabularies, and all ids as decimal text."""
    known = ranks(folder)
    first = np.zeros(len(known), np.int64)
    for token, rank in known.items():
        first[rank] = len(token)
    second = np.array([len(p) for p in _pieces(folder)[1]])
    return first, second, np.array([b"%d" % i for i in range(max(len(first), len(second)))], object)


def token_pair(text: str | None, folder: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a blank and ``text`` in both vocabularies; none if a tokenizer changes the bytes."""
    none = np.zeros(0, np.int64)
    if not text:
        return none, none
    model, pieces = _pieces(folder)
    second = model.encode(text)
    if b"".join(map(pieces.__getitem__, second)) != b" " + text.encode():
        return none, none
    return token_ids(" " + text, folder, special=False).astype(np.int64), np.array(second)


def align(first: np.ndarray, second: np.ndarray, folder: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links of two token sequences over the same bytes, and where groups end.

    Returns the linked positions in ``first`` and ``second``, and for every group its end in both.
    """
    sizes, other_sizes, _ = _tables(folder)
    ends, other_ends = np.cumsum(sizes[first]), np.cumsum(other_sizes[second])
    cuts = np.union1d(ends, other_ends)
    at, other_at = np.searchsorted(ends, cuts), np.searchsorted(other_ends, cuts)
    shared = (ends[at] == cuts) & (other_ends[other_at] == cuts)
    return at, other_at, at[shared] + 1, other_at[shared] + 1


def group_text(first: np.ndarray, second: np.ndarray, ends: np.ndarray, other_ends: np.ndarray, folder: str) -> bytes:
    """All groups as ``a1,a2|b1;a3|b2``."""
    names = _tables(folder)[2]
    marks, other_marks = np.full(len(first), b",", object), np.full(len(second), b",", object)
    marks[ends - 1], other_marks[other_ends - 1] = b"|", b";"
    group = np.repeat(np.arange(len(ends)), np.diff(np.r_[0, ends]))
    other_group = np.repeat(np.arange(len(ends)), np.diff(np.r_[0, other_ends]))
    order = np.argsort(np.r_[2 * group, 2 * other_group + 1], kind="stable")
    words = np.empty((len(order), 2), object)
    words[:, 0], words[:, 1] = np.r_[names[first], names[second]][order], np.r_[marks, other_marks][order]
    return b"".join(words.ravel().tolist())[:-1]


def _packed(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers, the first one sorted, as one zstd run."""
    parts = [np.diff(columns[0], prepend=0), *columns[1:]]
    return zstandard.compress(b"".join(np.asarray(p, "<u4").tobytes() for p in parts), 3)


def _unpacked(run: bytes, columns: int) -> list[np.ndarray]:
    out = list(np.frombuffer(zstandard.decompress(run), "<u4").reshape(columns, -1).astype(np.int64))
    out[0] = np.cumsum(out[0])
    return out


def _runs(docs: list[int], keys: list[np.ndarray]) -> list[tuple]:
    """The links of a block of documents as one run per radix."""
    ids = np.array(docs)
    owner = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
    links, times = np.unique((np.concatenate(keys) << 32) | owner, return_counts=True)
    radix, rows = (links >> 48) % RADIX, []
    for part in np.unique(radix):
        mine = radix == part
        pair, doc = links[mine] >> 32, links[mine] & _LOW
        held, doc = np.unique(doc, return_inverse=True)
        each, place = np.unique(pair, return_index=True)
        total = np.add.reduceat(times[mine], place)
        rows.append((None, None, None, None, None, None, int(part), ids[held].tolist(),
                     _packed(pair, doc, times[mine]), _packed(each, total)))
    return rows


_SPILL = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                    ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("radix", pa.int32()),
                    ("docs", pa.list_(pa.int64())), ("links", pa.binary()), ("totals", pa.binary())])
_SPILLED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, radix int, "
            "docs array<long>, links binary, totals binary")


def _spill(folder: str):
    def work(batches):
        for batch in batches:
            rows, docs, keys, size = [], [], [], 0
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                first, second = token_pair(text, folder)
                if not len(first):
                    rows.append((doc, 0, 0, 0, 0, "", None, None, None, None))
                    continue
                at, other_at, ends, other_ends = align(first, second, folder)
                digest = hashlib.sha256(group_text(first, second, ends, other_ends, folder)).hexdigest()
                rows.append((doc, len(first), len(second), len(ends), len(at), digest, None, None, None, None))
                docs.append(doc)
                keys.append((second[other_at] << 16) | first[at])
                size += len(at)
                if size > _BLOCK:
                    rows += _runs(docs, keys)
                    docs, keys, size = [], [], 0
            rows += _runs(docs, keys) if docs else []
            columns = list(zip(*rows, strict=True)) or [[]] * len(_SPILL)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _SPILL, strict=True)], schema=_SPILL)
    return work


def _merge(runs: pa.Table) -> pa.Table:
    """Counts of all pairs in sorted runs, by a k-way heap merge."""
    streams = [zip(*(c.tolist() for c in _unpacked(run, 2)), strict=True) for run in runs["totals"].to_pylist()]
    merged = [(pair, sum(map(itemgetter(1), same))) for pair, same in groupby(heapq.merge(*streams), itemgetter(0))]
    pairs, counts = zip(*merged, strict=True)
    return pa.table([pa.array(pairs, pa.int64()), pa.array(counts, pa.int64())], ["pair", "n"])


def _contribute(runs: pa.Table, counts: pa.Table) -> pa.Table:
    """What the corpus-wide counts say about the links of each document."""
    docs, best, total = [], [], []
    if runs.num_rows:
        order = np.argsort(counts["pair"].to_numpy())
        pairs, n = counts["pair"].to_numpy()[order], counts["n"].to_numpy()[order]
        side = np.flatnonzero(np.diff(pairs >> 16, prepend=-1))
        top = np.repeat(np.maximum.reduceat(n, side), np.diff(np.r_[side, len(n)]))
        for held, run in zip(runs["docs"].to_pylist(), runs["links"].to_pylist(), strict=True):
            pair, doc, times = _unpacked(run, 3)
            at = np.searchsorted(pairs, pair)
            docs.append(np.array(held))
            for out, value in ((best, times * (n[at] == top[at])), (total, times * n[at])):
                sums = np.zeros(len(held), np.int64)
                np.add.at(sums, doc, value)
                out.append(sums)
    columns = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in (docs, best, total)]
    return pa.table([pa.array(c, pa.int64()) for c in columns], ["doc_id", "n_best", "count_sum"])


def align_tokens(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Align two tokenizations of every document and weigh the links by the whole corpus.

    ``documents`` needs ``doc_id`` (unique) and ``text``; other columns are ignored, and so are
    rows without an id. Every text is read with a blank before it. ``tokenizers`` is the folder
    of both vocabularies (default: environment variable ``TOKENIZER_DIR``), which every executor must have.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``: tokens of both
    vocabularies, groups and links; links whose pair of ids is the most frequent one of the
    second id, ties included; the sum of all links' pair counts; and the digest of the
    groups. Null and empty texts, and those whose bytes a tokenizer changes, have zeros
    and an empty digest. An empty table gives an empty result.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    spilled = checkpointed(id_texts(documents).mapInArrow(_spill(folder), _SPILLED))
    runs = spilled.where("radix IS NOT NULL").select("radix", "docs", "links", "totals", F.xxhash64("links").alias("key"))
    most = runs.groupBy("radix").count().agg(F.max("count")).first()[0] or 1
    shares = -(-most // RUNS_PER_MERGE)
    runs = runs.withColumn("share", F.pmod("key", F.lit(shares).cast("long")))

    counts = checkpointed(runs.select("radix", "share", "totals").groupBy("radix", "share")
                          .applyInArrow(_merge, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")))
    by_radix = counts.select(F.pmod(F.shiftright("pair", 16), F.lit(RADIX)).cast("int").alias("radix"), F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))).alias("share"), "pair", "n")
    weighed = (runs.select("radix", "share", "docs", "links").groupBy("radix", "share")
               .cogroup(by_radix.groupBy("radix", "share"))
               .applyInArrow(_contribute, "doc_id long, n_best long, count_sum long")
               .groupBy("doc_id").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    found = spilled.where("radix IS NULL").join(weighed.hint("merge"), "doc_id", "left")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", *(
        F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_best", "count_sum")), "groups_sha256")


def document_alignments(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document."""
    return align_tokens(read_table(spark, root, "documents"))
