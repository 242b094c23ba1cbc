"""Cleaning specs: the shipped help-desk spec, loading and validation.

A spec is a plain dict (usually loaded from YAML) with the keys
``input_files``, ``mappings``, ``quality`` and ``output``.  It is checked on
the driver before any job starts, so a typo fails fast instead of after a
long scan.
"""

from __future__ import annotations

import inspect
import re
from typing import Any

from sparkscrub.functions import regex as rx
from sparkscrub.operators.mapping import TRANSFORMS, Transform, steps_of
from sparkscrub.operators.quality import ACTIONS

_NORMALIZE = {"name": "normalize_text", "lowercase": True, "strip_accents": True, "trim": True}

#: The help-desk ticket spec: 14 output columns from 11 export headers, the
#: duplicate rule (latest row per ticket id by creation date) and the
#: allowed ticket statuses.
SHIPPED_SPEC: dict[str, Any] = {
    "input_files": ["./data/source/"],
    "output": {"dir": "./data/source_limpio/", "format": "xlsx"},
    "schema": {
        "mesa_de_ayuda": "string",
        "nivel": "int",
        "prioridad": "string",
        "origen": "string",
        "estado": "string",
        "tipo": "string",
        "fecha_creacion": "datetime",
        "fecha_cierre": "datetime",
        "asunto": "string",
        "fecha_solucion": "datetime",
        "id": "string",
        "categoria_principal": "string",
        "subcategoria": "string",
        "accion": "string",
    },
    "mappings": {
        "mesa_de_ayuda": {
            "source": "Mesa de ayuda",
            "transforms": [dict(_NORMALIZE), {"name": "remove_pattern", "pattern": r"nivel\s*\d+"}],
        },
        "nivel": {
            "source": "Mesa de ayuda",
            "transforms": [
                {"name": "regex_extract", "pattern": r"nivel\s*(\d+)", "group": 1, "as_type": "int"}
            ],
        },
        "prioridad": {"source": "Prioridad", "transforms": [dict(_NORMALIZE)]},
        "origen": {"source": "Origen", "transforms": [dict(_NORMALIZE)]},
        "estado": {"source": "Estado", "transforms": [dict(_NORMALIZE)]},
        "tipo": {"source": "Tipo", "transforms": [dict(_NORMALIZE)]},
        "fecha_creacion": {
            "source": "Fecha de creación",
            "transforms": [{"name": "to_datetime", "format": None}, {"name": "to_isoformat"}],
        },
        "fecha_cierre": {
            "source": "Fecha de cierre",
            "transforms": [{"name": "to_datetime"}, {"name": "to_isoformat"}],
        },
        "asunto": {
            "source": "Asunto",
            "transforms": [{"name": "trim"}, {"name": "normalize_text", "lowercase": True}],
        },
        "fecha_solucion": {
            "source": "Fecha de solución",
            "transforms": [{"name": "to_datetime"}, {"name": "to_isoformat"}],
        },
        "id": {
            "source": "ID",
            "transforms": [{"name": "cast_type", "to": "string"}, {"name": "strip_leading_zeros"}],
        },
        "categoria_principal": {
            "source": "Categoría",
            "transforms": [{"name": "split_by", "delimiter": ">", "index": 1}, dict(_NORMALIZE)],
        },
        "subcategoria": {
            "source": "Categoría",
            "transforms": [{"name": "split_by", "delimiter": ">", "index": 2}, dict(_NORMALIZE)],
        },
        "accion": {
            "source": "Categoría",
            "transforms": [
                {"name": "split_by_rest", "delimiter": ">", "start_index": 3, "join_with": " > "},
                dict(_NORMALIZE),
            ],
        },
    },
    "quality": {
        "duplicates": {"key": "id", "action": "keep_latest", "latest_by": "fecha_creacion"},
        "allowed_values": {"estado": ["abierto", "cerrado", "en espera", "otro"]},
        "null_handling": {"fill_with_null": True},
    },
}

#: Export header text -> column of the ``ticket_rows`` table holding its cells.
TICKET_HEADERS: dict[str, str] = {
    "ID": "raw_id",
    "Mesa de ayuda": "raw_mesa_de_ayuda",
    "Prioridad": "raw_prioridad",
    "Origen": "raw_origen",
    "Estado": "raw_estado",
    "Tipo": "raw_tipo",
    "Fecha de creación": "raw_fecha_de_creacion",
    "Fecha de cierre": "raw_fecha_de_cierre",
    "Fecha de solución": "raw_fecha_de_solucion",
    "Asunto": "raw_asunto",
    "Categoría": "raw_categoria",
    "Descripción": "raw_descripcion",
}

#: The raw cell columns of ``ticket_rows``, in table order.
RAW_COLUMNS: list[str] = list(TICKET_HEADERS.values())

#: Output columns of a cleaning run: the source file, then the spec's targets.
CLEAN_COLUMNS: list[str] = ["source_file", *SHIPPED_SPEC["mappings"].keys()]


def load_spec(path: str) -> dict:
    """Read a YAML spec file."""
    import yaml

    with open(path, encoding="utf-8") as fh:
        return yaml.safe_load(fh)


def validate_spec(spec: dict, registry: dict[str, Transform] | None = None) -> list[dict]:
    """Problems found in ``spec``; an empty list means it can run.

    Each problem is ``{"path", "problem"}``: required keys, known transform
    names, parameters each transform accepts, regex patterns that compile
    (with the group they ask for), date formats, the duplicate action and
    allowed-value lists.
    """
    registry = TRANSFORMS if registry is None else registry
    problems: list[dict] = []

    def bad(path: str, problem: str) -> None:
        problems.append({"path": path, "problem": problem})

    if not isinstance(spec, dict):
        return [{"path": "", "problem": "spec is not a mapping"}]
    if not spec.get("input_files"):
        bad("input_files", "required and must not be empty")
    if "output" not in spec:
        bad("output", "required")
    elif not isinstance(spec["output"], dict):
        bad("output", "must be a mapping")
    mappings = spec.get("mappings")
    if not isinstance(mappings, dict) or not mappings:
        bad("mappings", "required and must map target columns to rules")
        mappings = {}
    for target, rule in mappings.items():
        base = f"mappings.{target}"
        if not isinstance(rule, dict) or not isinstance(rule.get("source"), str):
            bad(f"{base}.source", "required header text")
            continue
        items = rule.get("transforms") or []
        if not isinstance(items, list):
            bad(f"{base}.transforms", "must be a list")
            continue
        for i, item in enumerate(items):
            path = f"{base}.transforms[{i}]"
            if not isinstance(item, dict) or "name" not in item:
                bad(path, "each step needs a name")
                continue
            name = item["name"]
            if name not in registry:
                bad(path, f"unknown transform {name!r}")
                continue
            params = {k: v for k, v in item.items() if k != "name"}
            try:
                inspect.signature(registry[name]).bind(None, **params)
            except TypeError as exc:
                bad(path, f"bad parameters for {name}: {exc}")
                continue
            if "pattern" in params:
                try:
                    rx.validate(params["pattern"])
                    if name == "regex_extract":
                        rx.group_index(params["pattern"], params.get("group", 1))
                except (re.error, ValueError) as exc:
                    bad(path, f"bad pattern: {exc}")
            if name == "to_datetime" and params.get("format") not in (None, "mixed"):
                from sparkscrub.functions.dates import strftime_regex

                try:
                    strftime_regex(params["format"])
                except ValueError as exc:
                    bad(path, str(exc))
            if name in ("split_by", "split_by_rest") and params.get("delimiter", ">") == "":
                bad(path, "delimiter must not be empty")
            if name == "cast_type" and params.get("to", "string") not in ("string", "int", "float"):
                bad(path, f"cast target {params.get('to')!r} is ignored")
            if name == "regex_extract" and params.get("as_type") not in (None, "int"):
                bad(path, f"as_type {params.get('as_type')!r} is ignored")
        steps_of(rule)
    quality = spec.get("quality") or {}
    dup = quality.get("duplicates") or {}
    if dup:
        if dup.get("action") not in ACTIONS:
            bad("quality.duplicates.action", f"must be one of {', '.join(ACTIONS)}")
        if dup.get("key") not in mappings:
            bad("quality.duplicates.key", "must name a target column")
        if dup.get("action") == "keep_latest" and dup.get("latest_by") not in mappings:
            bad("quality.duplicates.latest_by", "must name a target column for keep_latest")
    for column, allowed in (quality.get("allowed_values") or {}).items():
        if column not in mappings:
            bad(f"quality.allowed_values.{column}", "must name a target column")
        if not isinstance(allowed, list) or not allowed:
            bad(f"quality.allowed_values.{column}", "must be a non-empty list")
    return problems
