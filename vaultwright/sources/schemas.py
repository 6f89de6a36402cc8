"""Declared schemas of the input tables, as Spark DDL."""

INPUT_SCHEMAS = {
    # Registered staging schemas, one per source system, and their load types (FULL, DELTA, ...).
    "load_config": "stage_schema string, load_type string",
    # Registered business rules. Each maps to the relation of the same name and is published if the flag is 1.
    "business_rules": """
        business_rule_schema string, business_rule_name string, access_layer_load int""",
    # Snapshots of the warehouse's information schema.
    "info_tables": "table_schema string, table_name string",
    "info_columns": """
        table_schema string, table_name string, column_name string, ordinal_position int""",
    # Catalog hierarchy. An object's address is the composite key (model_id, object_path).
    "catalog_objects": """
        model_id string, object_path array<string>, id string, object_type string, label string,
        description string, parent_id string, in_collection string, ordinal int,
        identifying boolean, status string, public_state string, tenant_id string""",
    # Named associations from one classifier (the domain) to another (the range).
    "catalog_associations": """
        id string, model_id string, assoc_type string, assoc_name string, has_domain string,
        has_range string""",
    # Column lineage: each input (side FROM) and output (side TO) of each transformation.
    "transform_ends": "resource_id string, side string, object_id string",
    # Patch requests sent to the catalog, with the HTTP response status.
    "catalog_patches": """
        patch_id bigint, sent_at timestamp_ntz, model_id string, object_path array<string>,
        status_code int, label string, description string, ordinal int, identifying boolean,
        status string""",
    # Raw responses to tenant requests for a full configuration table, normally JSON arrays.
    "config_downloads": """
        download_id bigint, tenant_name string, config_table string, fetched_at timestamp_ntz,
        status_code int, body string""",
    # Records landed in all staging tables.
    "stage_records": """
        record_id bigint, stage_schema string, stage_table string, load_ts timestamp_ntz,
        arrived_at timestamp_ntz, payload map<string,string>""",
    # Base table of the revenue model.
    "fact_nation_orders": """
        orderdate date, nation string, revenue decimal(18,2), loaded_at timestamp_ntz""",
    # Questions submitted to the semantic model, with their responses.
    "question_log": """
        question_id bigint, request_id string, asked_at timestamp_ntz, prompt string,
        status_code int,
        answer_items array<struct<
            item_type: string, item_text: string, suggestions: array<string>, sql_text: string>>""",
    # Typed source tables.
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": """
        c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string""",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "lineitem": "l_orderkey bigint, l_linenumber int, l_quantity double, l_shipdate timestamp_ntz",
}
