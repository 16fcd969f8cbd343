"""The byte-level BPE vocabulary, loaded once per Python worker."""

from __future__ import annotations

import base64
import functools
import os
import re

import tiktoken

#: How the vocabulary splits text before merging bytes.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


#: The vocabulary's control token, and its text.
END_OF_TEXT, END_TEXT = 50256, "<|endoftext|>"
#: White space in runs so long that the pattern would fail on them.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")


def tokenizer_path(folder: str | None, name: str) -> str:
    """A vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _encoding(folder: str | None, name: str, pattern: str) -> tiktoken.Encoding:
    with open(tokenizer_path(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


@functools.lru_cache(maxsize=2)
def byte_bpe(folder: str | None = None) -> tiktoken.Encoding:
    """The 50k byte-level BPE; ids from 50256 on are free for control tokens.

    The rank file gives the ids of the JSON form of the same vocabulary, several
    times faster.
    """
    return _encoding(folder, "byte_bpe_50k", PATTERN)


@functools.lru_cache(maxsize=2)
def _unsplit(folder: str | None) -> tiktoken.Encoding:
    """The same vocabulary for text that is one word as a whole."""
    return _encoding(folder, "byte_bpe_50k_unsplit", r"(?s).+")


def ordinary_ids(text: str, folder: str | None = None) -> list[int]:
    """Ids of a text in which control strings mean nothing.

    A very long run of white space is one word but for its last character, which
    belongs to what follows, so it is encoded by itself.
    """
    encode, ids, at = byte_bpe(folder).encode_ordinary, [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encode(text[at:run.start()]) + _unsplit(folder).encode_ordinary(text[run.start():end])
        at = end
    return ids + encode(text[at:]) if at else encode(text)


def token_ids(text: str, folder: str | None = None) -> list[int]:
    """Ids as the vocabulary's JSON form gives them: the text of its control token is that token."""
    first, *others = text.split(END_TEXT)
    ids = ordinary_ids(first, folder)
    for part in others:
        ids += [END_OF_TEXT, *ordinary_ids(part, folder)]
    return ids
