"""Token ids of whole texts from a tokenizer file, for use inside Arrow batches."""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Callable

import numpy as np

#: How byte-level BPE splits a text before merging.
BYTE_LEVEL_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

Encode = Callable[[list[str]], list[np.ndarray]]


def default_folder() -> str:
    """The folder that holds the tokenizer files, from the environment variable TOKENIZER_DIR."""
    return os.environ["TOKENIZER_DIR"]


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others take the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _byte_ranks(spec: dict) -> dict[bytes, int] | None:
    """Merge ranks, if the file is a plain byte-level BPE whose ids follow its merges."""
    model, before = spec["model"], spec.get("pre_tokenizer") or {}
    plain = (model.get("type") == "BPE" and before.get("type") == "ByteLevel"
             and before.get("use_regex", True) and not before.get("add_prefix_space")
             and not any(spec.get(k) for k in ("normalizer", "truncation", "padding"))
             and not any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix",
                                                "end_of_word_suffix", "byte_fallback")))
    if not plain:
        return None
    byte_of, added = _byte_of(), {t["content"] for t in spec["added_tokens"]}
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    if any(model["vocab"].get(a + b) != 256 + i for i, (a, b) in enumerate(pairs)):
        return None
    return {bytes(byte_of[c] for c in t): i for t, i in model["vocab"].items() if t not in added}


@functools.lru_cache(maxsize=4)
def encoder(path: str) -> Encode:
    """Texts to arrays of ids, as the file's own library gives them.

    ``.json`` files are read by ``tokenizers`` and ``.model`` files by ``sentencepiece``; no
    begin, end or other special token is added. For plain byte-level BPE the same ids come
    from ``tiktoken``, several times faster; texts in which a special token is spelled out go
    through ``tokenizers`` itself.
    """
    if path.endswith(".model"):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [np.array(x, np.uint32) for x in model.encode(texts, num_threads=1)]

    @functools.cache
    def own():
        """The file's own library, which most texts do not need beside the faster one."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        found = Tokenizer.from_file(path)
        found.no_truncation()
        found.no_padding()
        return found

    def by_library(texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in own().encode_batch(texts, add_special_tokens=False)]

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    ranks = _byte_ranks(spec)
    if ranks is None:
        return by_library

    import tiktoken
    fast = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
    special = [t["content"] for t in spec["added_tokens"]]

    def by_ranks(texts: list[str]) -> list[np.ndarray]:
        return [by_library([x])[0] if any(t in x for t in special)
                else np.array(fast.encode_ordinary(x), np.uint32) for x in texts]
    return by_ranks


@functools.lru_cache(maxsize=16)
def version(path: str) -> str:
    """Digest of a tokenizer file: counts made with another version must not be mixed in."""
    with open(path, "rb") as f:
        return hashlib.file_digest(f, "sha256").hexdigest()
