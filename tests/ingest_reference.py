"""Plain-Python statement of the landed-line rules, used to test the Spark loader."""

from __future__ import annotations

import base64
import json
import math
import re

import numpy as np

B64 = re.compile(r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$")
MISSING = object()


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _is_int(x):
    return isinstance(x, int) and not isinstance(x, bool) and -2**63 <= x < 2**63


def _is_num(x):
    return (isinstance(x, (int, float)) and not isinstance(x, bool))


def _f32(x):
    with np.errstate(over="ignore"):
        return float(np.float32(float(x)) if abs(float(x)) < 1e300 else np.float32(math.copysign(np.inf, float(x))))


def _b64(s):
    if not isinstance(s, str) or not B64.match(s):
        return None
    return base64.b64decode(s)


def bf16(raw):
    if raw is None or len(raw) % 2:
        return None
    u = np.frombuffer(raw, dtype="<u2").astype(np.uint32) << 16
    return [float(x) for x in u.view(np.float32)]


def check(value, dim=64, title_bytes=256, cat_bytes=32, code_bytes=16, max_index=29999,
          cap=5, tag_bytes=32):
    """(reason, row) for one landed line; reason None means accepted."""
    t = re.sub(r"^\s+|\s+$", "", value)
    if t == "":
        return "blank", None
    try:
        obj = json.loads(t, object_pairs_hook=_no_dups)
    except ValueError:
        return "bad_json", None
    if not isinstance(obj, dict):
        return "bad_json", None
    g = lambda k: obj.get(k, MISSING)
    absent = lambda x: x is MISSING or x is None
    pk = g("pk")
    if not _is_int(pk):
        return "bad_pk", None
    title = g("title")
    if not (isinstance(title, str) and len(title.encode("utf-8")) <= title_bytes):
        return "bad_title", None
    cat = g("category")
    if not (absent(cat) or (isinstance(cat, str) and len(cat.encode("utf-8")) <= cat_bytes)):
        return "bad_category", None
    score = g("score")
    if not (absent(score) or _is_num(score)):
        return "bad_score", None
    emb = g("embedding")
    vec = None
    if isinstance(emb, list) and len(emb) == dim and all(_is_num(x) for x in emb):
        vals = [_f32(x) for x in emb]
        if all(math.isfinite(v) for v in vals):
            vec = vals
    if vec is None:
        raw = _b64(g("embedding_bf16"))
        vals = bf16(raw) if raw is not None and len(raw) == 2 * dim else None
        if vals is not None and all(math.isfinite(v) for v in vals):
            vec = vals
    if vec is None:
        return "bad_vector", None
    code = g("bin_code")
    code_bytes_v = None
    if not absent(code):
        code_bytes_v = _b64(code)
        if code_bytes_v is None or len(code_bytes_v) != code_bytes:
            return "bad_bin_code", None
    terms = g("terms")
    tmap = None
    if not absent(terms):
        if not isinstance(terms, dict):
            return "bad_terms", None
        keys = []
        for k, v in terms.items():
            if not re.match(r"^-?[0-9]{1,18}$", k) or not _is_num(v):
                return "bad_terms", None
            keys.append(int(k))
        if len(set(keys)) != len(keys) or any(k < 0 or k > max_index for k in keys):
            return "bad_terms", None
        tmap = {int(k): _f32(v) for k, v in terms.items()}
    tags, refs = g("tags"), g("ref_ids")
    if not absent(tags):
        if not (isinstance(tags, list) and len(tags) <= cap
                and all(isinstance(x, str) and len(x.encode("utf-8")) <= tag_bytes for x in tags)):
            return "bad_array", None
    if not absent(refs):
        if not (isinstance(refs, list) and len(refs) <= cap and all(_is_int(x) for x in refs)):
            return "bad_array", None
    meta = g("meta")
    row = dict(pk=pk, title=title, category=None if absent(cat) else cat,
               score=None if absent(score) else float(score), embedding=vec,
               bin_code=code_bytes_v, terms=tmap, tags=None if absent(tags) else tags,
               ref_ids=None if absent(refs) else refs,
               meta=None if absent(meta) else meta)
    return None, row
