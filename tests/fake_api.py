"""A file-backed stand-in for the paged API, for tests (no network, no server).

``transport(root)`` and ``record_sleep(root)`` build the callables for one
fake, whose folder is passed as the source's ``transport_config`` option. The
folder holds ``<resource>.json`` (all records, as a JSON array) and an
optional ``script.json`` mapping "offset" to a list of canned failures served
before the real page: an integer is an HTTP status, "bad" a truncated body,
"down" a transport error. Every call is appended to ``calls.log``.
"""

from __future__ import annotations

import json
import os
import re

from filingflow.sources.paged_api import TransportError

def transport(root):
    return lambda url, params, headers, timeout: _serve(root, url, params, headers)


def _serve(root, url, params, headers):
    resource = url.rsplit("/", 1)[-1].removesuffix(".json")
    with open(os.path.join(root, "calls.log"), "a") as log:
        log.write(json.dumps({"resource": resource, "params": params, "headers": headers}) + "\n")
    with open(os.path.join(root, f"{resource}.json")) as f:
        records = json.load(f)
    records = sorted(records, key=lambda r: r[":id"])
    where = params.get("$where")
    if where:
        records = [r for r in records if _matches(r[":id"], where)]
    if params.get("$order") == ":id DESC":
        return 200, json.dumps(records[::-1][: int(params["$limit"])])
    if params.get("$select") == "count(*)":
        return 200, json.dumps([{"count": str(len(records))}])
    offset = int(params["$offset"])
    script_path = os.path.join(root, "script.json")
    if os.path.exists(script_path):
        with open(script_path) as f:
            script = json.load(f)
        pending = script.get(str(offset), [])
        if pending:
            failure = pending.pop(0)
            with open(script_path, "w") as f:
                json.dump(script, f)
            if failure == "down":
                raise TransportError("connection reset")
            if failure == "bad":
                return 200, '[{"a": '
            return int(failure), json.dumps({"error": True})
    page = records[offset: offset + int(params["$limit"])]
    return 200, json.dumps(page)


def _matches(row_id, where):
    """Understands ``:id > 'a' AND :id <= 'b'`` and ``:id <= 'b'``."""
    ok = True
    for part in where.split(" AND "):
        m = re.fullmatch(r":id (>|<=) '(.*)'", part.strip())
        op, value = m.group(1), m.group(2).replace("''", "'")
        ok = ok and (row_id > value if op == ">" else row_id <= value)
    return ok


def record_sleep(root):
    def sleep(seconds):
        with open(os.path.join(root, "sleeps.log"), "a") as f:
            f.write(f"{seconds}\n")
    return sleep
