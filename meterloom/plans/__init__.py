"""Telemetry logic as DataFrame transformations, with one package per domain.

Each package's ``queries`` module runs these transformations on a directory of Parquet tables. The
adjacent ``.sql`` files define the same results in plain DuckDB SQL; see ``definitions``.
"""
