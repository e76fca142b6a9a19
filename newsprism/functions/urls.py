"""URL expressions: RFC 3986 parsing and resolution, hosts, sites, canonical form, file names.

Spark's ``parse_url`` throws (or returns null) on URLs with spaces and does not
resolve relative references, so URLs are split with regular expressions into a
struct of ``scheme, authority, path, query, fragment``. A component that is
absent is null, which keeps "absent" apart from "present but empty" (``?`` with
nothing after it), as the RFC requires.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME = r"^([A-Za-z][A-Za-z0-9+.\-]*):"


def _by_name(fn):
    """Also accept a column name, and build the expression for each name once per process.

    The URL expressions are large; building them from Python costs a round
    trip per node, so a job that names its column reuses the built tree.
    """
    cache: dict[str, Column] = {}

    @functools.wraps(fn)
    def wrapper(arg):
        if isinstance(arg, str):
            if arg not in cache:
                cache[arg] = fn(F.col(arg))
            return cache[arg]
        return fn(arg)

    return wrapper


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Catalyst has no let-binding; without one, an expression used several times
    inside another is copied into the plan each time, and nested URL
    expressions grow exponentially. A one-element array mapped by ``transform``
    binds the value instead.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def parse(url: Column) -> Column:
    """Split a URL or relative reference into its five RFC 3986 components."""
    scheme = F.regexp_extract(url, _SCHEME, 1)
    rest = F.regexp_replace(url, _SCHEME, "")
    return F.struct(
        F.when(scheme != "", scheme).alias("scheme"),
        F.when(rest.startswith("//"), F.regexp_extract(rest, r"^//([^/?#]*)", 1)).alias("authority"),
        F.regexp_extract(rest, r"^(?://[^/?#]*)?([^?#]*)", 1).alias("path"),
        F.when(rest.rlike(r"^[^#]*\?"), F.regexp_extract(rest, r"^[^?#]*\?([^#]*)", 1)).alias("query"),
        F.when(F.instr(rest, "#") > 0, F.regexp_extract(rest, r"(?s)#(.*)", 1)).alias("fragment"),
    )


def unparse(parts: Column) -> Column:
    """Reassemble a parsed URL (RFC 3986 section 5.3)."""
    return F.concat(
        F.coalesce(F.concat(parts["scheme"], F.lit(":")), F.lit("")),
        F.coalesce(F.concat(F.lit("//"), parts["authority"]), F.lit("")),
        parts["path"],
        F.coalesce(F.concat(F.lit("?"), parts["query"]), F.lit("")),
        F.coalesce(F.concat(F.lit("#"), parts["fragment"]), F.lit("")),
    )


def remove_dot_segments(path: Column) -> Column:
    """Drop ``.`` and ``..`` segments; a final ``.`` or ``..`` leaves a trailing slash."""

    def on_segments(segs: Column) -> Column:
        kept = F.aggregate(
            F.slice(segs, 2, F.size(segs) - 1),
            F.array(segs[0]),
            lambda acc, s: F.when(s == ".", acc)
            .when(s == "..", F.when(F.size(acc) > 1, F.slice(acc, 1, F.size(acc) - 1)).otherwise(acc))
            .otherwise(F.array_append(acc, s)),
        )
        last = F.element_at(segs, -1)
        return F.array_join(
            F.when((F.size(segs) > 1) & last.isin(".", ".."), F.array_append(kept, F.lit(""))).otherwise(kept), "/"
        )

    return let(path, lambda p: F.when(F.instr(p, ".") == 0, p).otherwise(let(F.split(p, "/", -1), on_segments)))


def resolve(base: Column, ref: Column) -> Column:
    """Resolve a parsed reference against a parsed absolute base (RFC 3986 section 5.2.2).

    Pass plain column references or lambda variables: each is read several times.
    """
    ref_path = ref["path"]
    merged = F.when(base["authority"].isNotNull() & (base["path"] == ""), F.concat(F.lit("/"), ref_path)).otherwise(
        F.concat(F.regexp_replace(base["path"], r"[^/]*\z", ""), ref_path)
    )
    own = ref["scheme"].isNotNull() | ref["authority"].isNotNull()
    empty_path = ref_path == ""
    candidate = F.when(own | ref_path.startswith("/"), ref_path).when(empty_path, base["path"]).otherwise(merged)
    path = F.when(~own & empty_path, candidate).otherwise(remove_dot_segments(candidate))
    return F.struct(
        F.coalesce(ref["scheme"], base["scheme"]).alias("scheme"),
        F.when(own, ref["authority"]).otherwise(base["authority"]).alias("authority"),
        path.alias("path"),
        F.when(~own & empty_path, F.coalesce(ref["query"], base["query"])).otherwise(ref["query"]).alias("query"),
        ref["fragment"].alias("fragment"),
    )


def resolve_url(base_url: Column, ref: Column) -> Column:
    """Resolve reference string ``ref`` against absolute URL string ``base_url``."""
    return let(parse(base_url), lambda base: let(parse(ref), lambda r: unparse(resolve(base, r))))


@_by_name
def host(url: Column) -> Column:
    """Host of an absolute URL as written: no user info, no port, case kept."""
    authority = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1)
    return F.regexp_replace(F.regexp_replace(authority, r"^.*@", ""), r":[0-9]*\z", "")


@_by_name
def site_of(url: Column) -> Column:
    """Site name of a URL: its host lower-cased, without port and leading ``www.``."""
    return F.regexp_replace(F.lower(host(url)), r"^www\.", "")


@_by_name
def origin(url: Column) -> Column:
    """Scheme and lower-cased host (with port), e.g. ``http://a.example``."""
    scheme = F.lower(F.regexp_extract(url, _SCHEME, 1))
    authority = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1)
    hostport = F.lower(F.regexp_replace(authority, r"^.*@", ""))
    return F.concat(scheme, F.lit("://"), hostport)


@_by_name
def path_and_query(url: Column) -> Column:
    """The request target of an absolute URL: path (``/`` when empty) plus ``?query``."""
    p = parse(url)
    path = F.when(p["path"] == "", F.lit("/")).otherwise(p["path"])
    return F.concat(path, F.coalesce(F.concat(F.lit("?"), p["query"]), F.lit("")))


def percent_encode(text: Column) -> Column:
    """Percent-encode spaces and non-ASCII characters as upper-case UTF-8 ``%XX``.

    Everything else, including existing ``%XX`` escapes, is left as it is.
    """
    runs = F.regexp_extract_all(text, F.lit(r"[\x00-\x1F\x21-\x7F]+|[^\x00-\x1F\x21-\x7F]+"), 0)
    encoded = F.array_join(
        F.transform(
            runs,
            lambda r: F.when(r.rlike(r"^[\x00-\x1F\x21-\x7F]"), r).otherwise(
                F.regexp_replace(F.url_encode(r), r"\+", "%20")
            ),
        ),
        "",
    )
    return F.when(text.rlike(r"[^\x00-\x1F\x21-\x7F]"), encoded).otherwise(text)


@_by_name
def canonicalize(url: Column) -> Column:
    """Canonical spelling of an absolute URL, so that links to one page compare equal.

    Lower-cases the scheme and host, drops the fragment, turns an empty path into
    ``/``, sorts the ``key=value`` pairs of the query by key then value (blank
    values and keys stay; empty pairs and an empty query go), and percent-encodes
    spaces and non-ASCII characters. Path case, trailing slashes, ports, existing
    escapes and tracking parameters stay. Canonicalizing twice changes nothing.
    """
    return let(parse(url), _canonical)


def _canonical(p: Column) -> Column:
    authority = p["authority"]
    userinfo = F.regexp_extract(authority, r"^(.*@)", 1)
    hostport = F.lower(F.regexp_replace(authority, r"^.*@", ""))
    authority = F.when(authority.isNotNull(), F.concat(userinfo, hostport))
    path = percent_encode(p["path"])
    path = F.when(authority.isNotNull() & (path == ""), F.lit("/")).otherwise(path)
    pairs = F.filter(F.split(percent_encode(p["query"]), "&", -1), lambda s: s != "")
    keyed = F.transform(
        pairs,
        lambda s: F.struct(
            F.substring_index(s, "=", 1).alias("k"),
            F.when(F.instr(s, "=") > 0, F.substring(s, F.instr(s, "=") + 1, F.length(s) + 1))
            .otherwise(F.lit(""))
            .alias("v"),
            s.alias("pair"),
        ),
    )
    query = F.array_join(F.transform(F.array_sort(keyed), lambda t: t["pair"]), "&")
    query = F.when(p["query"].isNotNull() & (query != ""), query)
    return unparse(
        F.struct(
            F.lower(p["scheme"]).alias("scheme"),
            authority.alias("authority"),
            path.alias("path"),
            query.alias("query"),
            F.lit(None).cast("string").alias("fragment"),
        )
    )


@_by_name
def file_stem(url: Column) -> Column:
    """File name stem of a URL: each character outside ``[a-zA-Z0-9_.-]`` becomes one ``_``."""
    return F.regexp_replace(url, r"[^a-zA-Z0-9_.\-]", "_")


def host_allowed(url_host: Column, domains: Column) -> Column:
    """True when the host equals an allowed domain or is a subdomain of one.

    A null or empty list allows every host; null entries are ignored; the
    comparison ignores case.
    """
    h = F.lower(url_host)
    allowed = F.exists(
        domains,
        lambda d: d.isNotNull() & ((h == F.lower(d)) | h.endswith(F.concat(F.lit("."), F.lower(d)))),
    )
    return F.when(domains.isNull() | (F.size(domains) == 0), F.lit(True)).otherwise(allowed)


def is_http(url: Column) -> Column:
    """True for ``http`` and ``https`` URLs (scheme case ignored)."""
    return F.lower(F.regexp_extract(url, _SCHEME, 1)).isin("http", "https")
