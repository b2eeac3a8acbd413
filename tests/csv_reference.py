"""A plain-Python CSV reader with the same rules, used to check the Spark parser."""

from flowlake.functions.text import strip_ws_py


def split_line(t: str) -> list:
    """Fields of one line; a quoted field is returned as ('q', text_without_quotes)."""
    out, i, n = [], 0, len(t)
    while True:
        if i < n and t[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if t[j] == '"':
                    if j + 1 < n and t[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(t[j])
                j += 1
            if j >= n:
                k = t.find(",", i)
                k = n if k < 0 else k
                out.append(t[i:k])
            else:
                k = t.find(",", j + 1)
                k = n if k < 0 else k
                out.append(("q", "".join(buf) + t[j + 1:k]))
            i = k
        else:
            k = t.find(",", i)
            k = n if k < 0 else k
            out.append(t[i:k])
            i = k
        if i >= n:
            break
        i += 1
        if i == n:
            out.append("")
            break
    return out


def text_of(f) -> str:
    return f[1] if isinstance(f, tuple) else f


def parse(lines):
    """lines: iterable of (source_file, line_number, bytes). Returns rows, rejects, headers, totals."""
    files = {}
    for f, n, b in lines:
        files.setdefault(f, []).append((n, b))
    rows, rejects, headers, totals = {}, {}, {}, {}
    for f, items in files.items():
        items.sort()
        header, count = None, 0
        for n, b in items:
            t = b.decode("utf-8", "replace")
            if t == "":
                continue
            fs = split_line(t)
            if n == 1:
                header = [strip_ws_py(text_of(x)) for x in fs]
                for i, x in enumerate(fs):
                    headers[(f, i + 1)] = (text_of(x), header[i], header[i] not in header[i + 1:])
                continue
            if header is None or len(fs) != len(header):
                rejects[(f, n)] = (len(fs), len(header) if header else None, t)
                continue
            rows[(f, n)] = dict(zip(header, [strip_ws_py(text_of(x)) for x in fs]))
            count += 1
        totals[f] = count
    return rows, rejects, headers, totals
