"""A plain-Python model of the export rules, used only to check the Spark jobs.

It processes every line in file order on one machine, which is fine for the
small test tables and makes the rules easy to read next to the Spark plans.
"""

from __future__ import annotations

import datetime
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

PRICE = re.compile(r"[+-]?(?=\.?[0-9])[0-9]*\.?[0-9]*")
QUANTITY = re.compile(r"[+-]?[0-9]+")
DATE = re.compile(r"[0-9]{8}")
HEADER = "Name\tAddress\tCity\tCountry\tRegion\tProductName\tProductCategory\tProductCategoryDescription\tProductUnitPrice\tQuantityOrdered\tOrderDate"


def read_lines(path: str) -> list[tuple[str, int, str]]:
    t = pq.read_table(path).to_pydict()
    return list(zip(t["file_name"], t["line_no"], t["line"]))


def data_lines(rows):
    return sorted([r for r in rows if r[1] > 0], key=lambda r: (r[0], r[1]))


def fields(line: str) -> list[str]:
    return line.strip().split("\t")


def lst(fs, i):
    return [e.strip() for e in fs[i].split(";")] if i < len(fs) else None


def price(text: str):
    if not PRICE.fullmatch(text):
        return None
    d = Decimal(text).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    return d if abs(d) < Decimal(10) ** 14 else None


def quantity(text: str):
    return int(text) if QUANTITY.fullmatch(text) and abs(int(text)) < 2 ** 63 else None


def date(text: str):
    if not DATE.fullmatch(text):
        return None
    try:
        return datetime.datetime.strptime(text, "%Y%m%d").date()
    except ValueError:
        return None


def number(keys):
    return {k: i + 1 for i, k in enumerate(sorted(keys))}


class Model:
    def __init__(self, rows):
        self.lines = data_lines(rows)
        self.parsed = [(fn, ln, fields(line)) for fn, ln, line in self.lines]
        self._build()

    def _build(self):
        """Each list field as a relation from (line, position) to its value, then the rules as set operations."""
        fields_of = dict(enumerate(f for _, _, f in self.parsed))
        cell = {i: {(k, p): v for k, f in fields_of.items() for p, v in enumerate(lst(f, i) or [], 1)} for i in range(5, 11)}
        shared = lambda *columns: sorted(set.intersection(*(set(cell[i]) for i in columns)))
        highest = lambda pairs: dict(sorted(pairs))

        places = {(f[3].strip(), f[4].strip()) for f in fields_of.values() if len(f) > 4} - {(c, "") for c in {f[3].strip() for f in fields_of.values() if len(f) > 3}}
        self.region = number({region for _, region in places})
        self.country = [(i, c, self.region[r]) for (c, r), i in number(places).items()]
        country_id = highest((c, i) for i, c, _ in self.country)

        names = {k: f[0].split() for k, f in fields_of.items()}
        people = [k for k, f in fields_of.items() if len(f) > 3 and len(names[k]) > 1 and f[3].strip() in country_id]
        people.sort(key=lambda k: (" ".join(names[k]), k))
        self.customer = [
            (i, names[k][0], " ".join(names[k][1:]), fields_of[k][1].strip(), fields_of[k][2].strip(), country_id[fields_of[k][3].strip()])
            for i, k in enumerate(people, 1)
        ]
        self.customer_id = {" ".join(names[k]): i for i, k in enumerate(people, 1)}

        described = {cell[6][x]: cell[7][x] for x in shared(6, 7) if cell[6][x]}
        self.cat_id = number(described)
        self.category = [(i, c, described[c]) for c, i in self.cat_id.items()]
        offers = [(cell[5][x], price(cell[8][x]), self.cat_id[cell[6][x]]) for x in shared(5, 6, 8) if cell[6][x] in self.cat_id]
        offers = [x for x in offers if x[1] is not None]
        self.priced = [x[:2] for x in offers]
        final = {x[0]: x for x in offers}
        self.product_id = number(final)
        self.product = [(i, *final[n]) for n, i in self.product_id.items()]

        line_rules = {
            "blank": lambda k: fields_of[k] == [""],
            "short": lambda k: len(fields_of[k]) < 11,
            "one_token_name": lambda k: len(names[k]) < 2,
            "unknown_customer": lambda k: " ".join(names[k]) not in self.customer_id,
        }
        item_rules = {
            "misaligned": lambda x: any(x not in cell[i] for i in (5, 9, 10)),
            "unknown_product": lambda x: cell[5][x] not in self.product_id,
            "bad_quantity": lambda x: quantity(cell[9][x]) is None,
            "bad_date": lambda x: date(cell[10][x]) is None,
        }
        first = lambda rules, x: next((name for name, broken in rules.items() if broken(x)), None)
        rejected = {k: first(line_rules, k) for k in fields_of}
        items = {x: first(item_rules, x) for x in sorted(set(cell[5]) | set(cell[9]) | set(cell[10])) if not rejected[x[0]]}
        where = lambda k: self.parsed[k][:2]
        self.qlines = [(*where(k), why) for k, why in rejected.items() if why]
        self.qitems = [(*where(k), p, why) for (k, p), why in items.items() if why]
        kept = [x for x, why in items.items() if not why]
        self.own_prices = [price(cell[8].get(x, "")) for x in kept]
        self.order_detail = [
            (i, self.customer_id[" ".join(names[x[0]])], self.product_id[cell[5][x]], date(cell[10][x]), quantity(cell[9][x]))
            for i, x in enumerate(kept, 1)
        ]

    def key_map(self):
        out = {}
        def put(dim, key, i):
            out[(dim, key)] = max(i, out.get((dim, key), 0))
        for r, i in self.region.items():
            put("region", r, i)
        for i, c, _ in self.country:
            put("country", c, i)
        for r in self.customer:
            put("customer", r[1] + " " + r[2], r[0])
        for i, c, _ in self.category:
            put("category", c, i)
        for i, n, _, _ in self.product:
            put("product", n, i)
        return [(d, k, i) for (d, k), i in out.items()]

    def field_profile(self):
        from collections import Counter
        return list(Counter(len(f) for _, _, f in self.parsed).items())

    def top_names(self, k=10):
        from collections import Counter
        c = Counter()
        for _, _, f in self.parsed:
            tok = f[0].split()
            if len(tok) >= 2:
                c[" ".join(tok)] += 1
        return sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:k]

    def duplicates(self):
        from collections import Counter
        c = Counter(line.strip() for _, _, line in self.lines if line.strip())
        return [(t, n) for t, n in c.items() if n >= 2]

    def country_conflicts(self):
        region_name = {i: r for r, i in self.region.items()}
        by = {}
        for cid, c, rid in self.country:
            by.setdefault(c, []).append((cid, region_name[rid]))
        return [(c, len(v), tuple(sorted(r for _, r in v)), max(i for i, _ in v)) for c, v in by.items() if len(v) >= 2]

    def price_conflicts(self):
        by, kept = {}, {}
        for n, v in self.priced:
            by.setdefault(n, set()).add(v)
            kept[n] = v
        return [(n, len(s), float(min(s)), float(max(s)), float(kept[n])) for n, s in by.items() if len(s) >= 2]

    def description_conflicts(self):
        by, kept = {}, {}
        for _, _, f in self.parsed:
            if len(f) >= 8:
                for c, d in zip(lst(f, 6), lst(f, 7)):
                    if c:
                        by.setdefault(c, set()).add(d)
                        kept[c] = d
        return [(c, len(s), kept[c]) for c, s in by.items() if len(s) >= 2]


def file_summary(rows):
    files = {}
    for fn, ln, line in rows:
        s = files.setdefault(fn, {"header": None, "data": 0, "nos": set()})
        if ln == 0:
            s["header"] = line.strip() == HEADER
        elif ln > 0:
            s["data"] += 1
            s["nos"].add(ln)
    return [(fn, bool(s["header"]), s["data"], len(s["nos"])) for fn, s in files.items()]
