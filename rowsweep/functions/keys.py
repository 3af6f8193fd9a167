"""Column expressions shared by the jobs: key normal forms and stable ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Account number of the provider's own root account, never purged in bulk mode.
PROTECTED_ACCOUNT = "100000"


def id_key(c: Column | str) -> Column:
    """Account UUIDs compare ignoring case: some exports upper-case them."""
    return F.lower(F.col(c) if isinstance(c, str) else c)


def op_kind(c: Column | str) -> Column:
    """Change-log operation with surrounding spaces removed, lower-cased."""
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def username_key(c: Column | str) -> Column:
    """Login name compared ignoring case and trailing spaces, keeping accents.

    Spark's ``lower`` applies full Unicode case mapping.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, r" +$", ""))


def stable_uuid(namespace: str, *parts: Column | str) -> Column:
    """A UUID-shaped id derived from a namespace and a natural key.

    Reruns produce the same id for the same key, so inserting a row twice is
    detectable and idempotent, unlike a random ``uuid()``.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    h = F.sha2(F.concat_ws("\u0001", F.lit(namespace), *[F.coalesce(c.cast("string"), F.lit("\u0000")) for c in cols]), 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )


def like_mask_pattern(mask: str) -> str:
    """Turn a product mask into a ``LIKE`` pattern for a substring match.

    ``_`` and ``%`` stay wildcards.  A backslash before an ordinary character
    is dropped, since Spark's ``LIKE`` rejects that escape.
    """
    if mask is None or mask == "":
        raise ValueError("an empty mask would match every product; refusing it")
    out = []
    i = 0
    while i < len(mask):
        ch = mask[i]
        if ch == "\\":
            nxt = mask[i + 1] if i + 1 < len(mask) else ""
            if nxt in ("_", "%", "\\"):
                out.append("\\" + nxt)
                i += 2
                continue
            i += 1
            continue
        out.append(ch)
        i += 1
    return "%" + "".join(out) + "%"
