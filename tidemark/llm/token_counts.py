"""Update token counts incrementally after edits, without re-encoding whole documents.

A byte-level BPE tokenizer splits text into *pre-tokens* and encodes each independently, so their
token counts are additive. Each document stores a segment tree whose leaves are runs of pre-tokens
and whose nodes hold the character and token counts of their subtrees. An edit re-encodes the
affected leaves and stops as soon as the pre-tokens realign with an existing leaf boundary.
"""

import base64
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema

from tidemark.llm import arrays
from tidemark.llm.frames import select_texts

# The pre-token pattern of the GPT-2 family of vocabularies.
BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_REMEMBERED = 500_000
_MAX_REMEMBERED_CHARS = 64
_LEAF_GROWTH = 4

_TREE_TYPE = pa.struct({"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())})
_INDEXED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_tokens": pa.int64(),
        "tree": _TREE_TYPE,
    }
)
_EDITED_SCHEMA = pa.schema(
    [
        *_INDEXED_SCHEMA,
        *(
            (name, pa.int64())
            for name in ("n_tokens_before", "n_edits", "chars_encoded")
        ),
    ]
)


@dataclass(frozen=True)
class Tokenizer:
    """A BPE vocabulary given as merge `ranks`, and a `pattern` that splits any text into pre-tokens.

    The pattern must not use lookbehind, and may read at most `lookahead` characters past the end
    of a pre-token.
    """

    ranks: dict[bytes, int]
    pattern: str = BYTE_BPE_PATTERN
    lookahead: int = 2
    pretokens_per_leaf: int = 32

    @classmethod
    def from_file(cls, path: str, **kwargs) -> "Tokenizer":
        """Load a `.tiktoken` file, which has one base64-encoded token and its rank per line."""
        with open(path, "rb") as file:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, file)
            }
        return cls(ranks, **kwargs)


class PretokenCounter(dict):
    """A bounded cache of token counts per pre-token. Long pre-tokens are counted but not cached."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.pattern = regex.compile(tokenizer.pattern)
        self._encode = tiktoken.Encoding(
            "pre-token",
            pat_str=r"[\s\S]+",
            mergeable_ranks=tokenizer.ranks,
            special_tokens={},
        ).encode_ordinary

    def __missing__(self, pretoken: str) -> int:
        count = len(self._encode(pretoken))
        if len(self) >= _MAX_REMEMBERED:
            self.clear()
        if len(pretoken) <= _MAX_REMEMBERED_CHARS:
            self[pretoken] = count
        return count

    def leaves(self, pretokens: Iterable[str], leaf_size: int) -> list[tuple[int, int]]:
        """Return the character and token counts for each batch of `leaf_size` pre-tokens."""
        get_count = self.__getitem__
        return [
            (len("".join(run)), sum(map(get_count, run)))
            for run in batched(pretokens, leaf_size)
        ]


class SegmentTree:
    """Segment tree of `chars` and `tokens` sums, rooted at 1. Node k has children 2k and 2k + 1."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, leaves: list[tuple[int, int]]) -> "SegmentTree":
        """Build a tree from `leaves`, padded with empty leaves to a power of two."""
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls([0] * 2 * capacity, [0] * 2 * capacity)
        tree.assign(capacity, leaves or [(0, 0)])
        return tree

    def find(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing the character at `position`.

        Positions past the end of the text map to the last leaf.
        """
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def assign(self, first_leaf: int, leaves: list[tuple[int, int]]) -> None:
        """Overwrite consecutive leaves and recompute only their ancestors."""
        for sums, values in zip((self.chars, self.tokens), zip(*leaves)):
            low = first_leaf
            high = first_leaf + len(values) - 1
            sums[low : high + 1] = values
            while low > 1:
                low, high = low // 2, high // 2
                for node in range(low, high + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]

    def splice(
        self, first_leaf: int, last_leaf: int, leaves: list[tuple[int, int]]
    ) -> None:
        """Replace `first_leaf` through `last_leaf` with any number of leaves and rebuild the tree."""
        nodes = list(zip(self.chars, self.tokens))
        spliced = [
            *nodes[len(nodes) // 2 : first_leaf],
            *leaves,
            *nodes[last_leaf + 1 :],
        ]
        tree = self.over([leaf for leaf in spliced if leaf[0]])
        self.chars, self.tokens = tree.chars, tree.tokens


def build_tree(text: str, counter: PretokenCounter) -> SegmentTree:
    """Encode the full text and build its segment tree."""
    pretokens = counter.pattern.findall(text, concurrent=False)
    return SegmentTree.over(
        counter.leaves(pretokens, counter.tokenizer.pretokens_per_leaf)
    )


def apply_edit(
    text: str,
    tree: SegmentTree,
    start: int,
    end: int,
    replacement: str,
    counter: PretokenCounter,
) -> tuple[str, int]:
    """Replace `text[start:end]` and update the tree in place.

    Returns the new text and the number of characters re-encoded.
    """
    tokenizer = counter.tokenizer
    first_leaf, scan_start = tree.find(max(start - tokenizer.lookahead, 0))
    last_leaf, last_leaf_start = tree.find(max(end - 1, 0))
    boundary = (
        last_leaf_start + tree.chars[last_leaf] + len(replacement) - (end - start)
    )
    text = "".join([text[:start], replacement, text[end:]])

    pretokens, position = [], scan_start
    matches = counter.pattern.finditer(text, scan_start, concurrent=False)
    while position != boundary:
        if position < boundary:
            pretokens.append(next(matches)[0])
            position += len(pretokens[-1])
        else:
            last_leaf += 1
            boundary += tree.chars[last_leaf]

    n_slots = last_leaf - first_leaf + 1
    leaf_size = len(pretokens) // n_slots + 1
    if leaf_size > _LEAF_GROWTH * tokenizer.pretokens_per_leaf:
        tree.splice(
            first_leaf,
            last_leaf,
            counter.leaves(pretokens, tokenizer.pretokens_per_leaf),
        )
    else:
        leaves = counter.leaves(pretokens, leaf_size)
        tree.assign(first_leaf, leaves + [(0, 0)] * (n_slots - len(leaves)))
    return text, position - scan_start


def index_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each document's `doc_id`, `text`, `n_tokens` and the `tree` used by `apply_edits`.

    The result can be stored as Parquet. Null text is treated as empty and has no tokens, and
    special tokens are encoded as ordinary text. Rows with a null ID are dropped, rows are
    deduplicated by ID, other columns are ignored, and empty input yields empty output.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(vars(tokenizer))

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, counter in _iter_slices_with_counter(batches, tokenizer_broadcast):
            trees = [build_tree(text, counter) for text in batch["text"].to_pylist()]
            columns = [
                *batch.columns,
                [tree.tokens[1] for tree in trees],
                [*map(vars, trees)],
            ]
            yield pa.record_batch(columns, schema=_INDEXED_SCHEMA)

    texts = select_texts(docs).withColumn("text", make_valid_utf8("text"))
    return texts.mapInArrow(index_batches, from_arrow_schema(_INDEXED_SCHEMA))


def apply_edits(
    indexed_docs: DataFrame, tokenizer: Tokenizer, edits: Column | str = "edits"
) -> DataFrame:
    """Apply edits to documents indexed by `index_tokens` or a previous call with the same tokenizer.

    `edits` is an array of structs with `start`, `end` and `replacement`. Positions are zero-based
    code point offsets, end exclusive, into the text as it was before this call. Edits are applied
    in order of start, end and replacement, and each is clamped to the text bounds and trimmed to
    avoid overlapping earlier edits. A null replacement deletes the range, an edit with a null
    position is skipped, and a null array is a no-op.

    Returns the `index_tokens` columns for the edited texts, plus `n_tokens_before`, `n_edits` and
    `chars_encoded` (the number of characters re-encoded). Other columns are ignored.
    """
    tokenizer_broadcast = indexed_docs.sparkSession.sparkContext.broadcast(
        vars(tokenizer)
    )

    def edit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, counter in _iter_slices_with_counter(batches, tokenizer_broadcast):
            rows = [_edit_document(row, counter) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, _EDITED_SCHEMA)

    edits = col(edits) if isinstance(edits, str) else edits
    docs_with_edits = indexed_docs.select(
        "doc_id", "text", "tree", edits.alias("edits")
    )
    return docs_with_edits.mapInArrow(edit_batches, from_arrow_schema(_EDITED_SCHEMA))


def _iter_slices_with_counter(
    batches, tokenizer_broadcast
) -> Iterator[tuple[pa.RecordBatch, PretokenCounter]]:
    """Yield each batch slice with a `PretokenCounter` that is created lazily, once per task."""
    counter = None
    for batch in arrays.slice_batches(batches):
        counter = (
            PretokenCounter(Tokenizer(**tokenizer_broadcast.value))
            if counter is None
            else counter
        )
        yield batch, counter


def _edit_document(row: dict, counter: PretokenCounter) -> dict:
    text = row["text"]
    tree = SegmentTree(**row["tree"])
    valid_edits = sorted(
        (edit["start"], edit["end"], edit["replacement"] or "")
        for edit in row["edits"] or ()
        if edit and None not in (edit["start"], edit["end"])
    )
    n_tokens_before = tree.tokens[1]
    original_length = len(text)
    last_end = 0
    chars_encoded = 0
    for start, end, replacement in valid_edits:
        start = min(max(start, last_end), original_length)
        last_end = min(max(end, start), original_length)
        shift = len(text) - original_length
        text, n_chars = apply_edit(
            text, tree, start + shift, last_end + shift, replacement, counter
        )
        chars_encoded += n_chars
    return {
        "doc_id": row["doc_id"],
        "text": text,
        "n_tokens": tree.tokens[1],
        "tree": vars(tree),
        "n_tokens_before": n_tokens_before,
        "n_edits": len(valid_edits),
        "chars_encoded": chars_encoded,
    }
