"""A plain sequential consumer that the distributed framing is checked against.

It walks each shard's records in seq order exactly as a single-shard consumer
would: outside a frame a header opens one, the next ``segments`` records belong to
it whatever they hold, other records are skipped.
"""

import hashlib
import json


def _reject_constant(name):
    raise ValueError(name)


def parse_header(data: bytes):
    try:
        text = data.decode("utf-8")
        doc = json.loads(text, parse_constant=_reject_constant)
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(doc, dict):
        return None
    payload = doc.get("payload")
    if not isinstance(payload, dict):
        return None
    sid, seg = payload.get("id"), payload.get("segments")
    if not isinstance(sid, str) or type(seg) is not int or seg <= 0:
        return None
    ck = payload.get("checksum")
    return {"id": sid, "segments": seg, "checksum": ck if isinstance(ck, str) else None}


def consume(records, timeout_us=None):
    """records: iterable of (stream, shard_id, seq, arrival_us, data). Returns frame dicts."""
    shards = {}
    for stream, shard, seq, arr, data in records:
        shards.setdefault((stream, shard), {})[seq] = (arr, data)
    frames = []
    for (stream, shard), by_seq in shards.items():
        seqs = sorted(by_seq)
        i = 0
        open_frame = None
        while i < len(seqs):
            seq = seqs[i]
            arr, data = by_seq[seq]
            if open_frame is None:
                h = parse_header(data)
                if h is not None:
                    open_frame = {"stream": stream, "shard_id": shard, "attempt": seq, "snapshot_id": h["id"],
                                  "segments_expected": h["segments"], "checksum_expected": h["checksum"],
                                  "parts": [], "max_arr": arr}
                i += 1
                continue
            if timeout_us is not None and arr - open_frame["max_arr"] > timeout_us:
                frames.append(_close(open_frame, complete=False))
                open_frame = None
                continue
            open_frame["parts"].append(data)
            open_frame["max_arr"] = max(open_frame["max_arr"], arr)
            i += 1
            if len(open_frame["parts"]) == open_frame["segments_expected"]:
                frames.append(_close(open_frame, complete=True))
                open_frame = None
        if open_frame is not None:
            frames.append(_close(open_frame, complete=False))
    best = {}
    for f in frames:
        if f["status"] == "complete":
            key = (f["attempt"], f["shard_id"], f["stream"])
            if f["snapshot_id"] not in best or key < best[f["snapshot_id"]]:
                best[f["snapshot_id"]] = key
    for f in frames:
        f["accepted"] = f["status"] == "complete" and best.get(f["snapshot_id"]) == (f["attempt"], f["shard_id"], f["stream"])
    return frames


def _close(f, complete):
    payload = b"".join(f["parts"])
    actual = hashlib.sha256(payload).hexdigest() if complete else None
    if not complete:
        status = "incomplete"
    elif actual == f["checksum_expected"]:
        status = "complete"
    else:
        status = "checksum_failure"
    return {
        "stream": f["stream"], "shard_id": f["shard_id"], "attempt": f["attempt"], "snapshot_id": f["snapshot_id"],
        "segments_expected": f["segments_expected"], "segments_received": len(f["parts"]),
        "bytes_received": len(payload), "checksum_expected": f["checksum_expected"], "checksum_actual": actual,
        "status": status,
    }
