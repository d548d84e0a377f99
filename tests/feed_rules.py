"""A line-at-a-time Python statement of the feed rules, used as a brute-force check."""

import json

_SPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())

FIELDS = [("reviewerID", "reviewer_id", "string"), ("asin", "product_id", "string"),
          ("reviewerName", "reviewer_name", "string"), ("helpful", "helpful", "integer_list"),
          ("reviewText", "review_text", "string"), ("overall", "overall", "number"),
          ("summary", "summary", "string"), ("unixReviewTime", "unix_review_time", "integer"),
          ("reviewTime", "review_time", "string"), ("category", "category", "string")]


def _typed(value, kind):
    if kind == "string":
        return value if isinstance(value, str) else None
    if kind == "number":
        return float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None
    if kind == "integer":
        return value if isinstance(value, int) and not isinstance(value, bool) else None
    if kind == "integer_list":
        ok = isinstance(value, list) and all(
            v is None or (isinstance(v, int) and not isinstance(v, bool)) for v in value)
        return tuple(value) if ok else None
    raise ValueError(kind)


def parse(line):
    """(blank, malformed, fields dict, bad_type, obj) for one raw line."""
    s = line.strip(_SPACE)
    if s == "":
        return True, False, {c: None for _, c, _ in FIELDS}, False, None
    try:
        obj = json.loads(s)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return False, True, {c: None for _, c, _ in FIELDS}, False, None
    fields = {c: _typed(obj.get(k), kind) if obj.get(k) is not None else None for k, c, kind in FIELDS}
    bad = ((obj.get("overall") is not None and fields["overall"] is None)
           or (obj.get("unixReviewTime") is not None and fields["unix_review_time"] is None))
    return False, False, fields, bad, obj


def status(line):
    blank, malformed, f, bad, _ = parse(line)
    if blank:
        return "blank"
    if malformed:
        return "malformed"
    if not f["reviewer_id"] or not f["product_id"]:
        return "missing_key"
    if f["review_text"] is None:
        return "missing_text"
    if f["category"] is None:
        return "missing_category"
    if bad:
        return "bad_type"
    return "ok"
