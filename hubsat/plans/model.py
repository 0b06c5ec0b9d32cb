"""The order warehouse's vault model: stages, hubs, links and satellites.

Pure declarations. The operators know nothing of this model; the plans in
this package feed these specs to them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# ---------------------------------------------------------------- stages


@dataclass(frozen=True)
class StageSpec:
    name: str
    feed: str
    rsrc: str
    hash_keys: tuple[tuple[str, tuple[str, ...]], ...]
    diff: tuple[str, tuple[str, ...]]
    link_keys: tuple[tuple[str, tuple[str, ...]], ...] = ()
    # Valid-key view: its name, the key checked, and the placeholder it drops.
    valid_view: str = ""
    valid_key: str = ""
    valid_placeholder: int | None = -1


STAGES: dict[str, StageSpec] = {
    s.name: s
    for s in (
        StageSpec(
            "stage_customer", "customer", "CUSTOMER_SOURCE",
            (("customer_hk", ("c_custkey",)),),
            ("customer_hashdiff", ("c_name", "c_address", "c_phone", "c_acctbal",
                                   "c_mktsegment", "c_comment", "c_nationkey")),
            valid_view="stg_customer_valid_keys", valid_key="c_custkey",
        ),
        StageSpec(
            "stage_orders", "orders", "ORDER_SOURCE",
            (("order_hk", ("o_orderkey",)), ("customer_hk", ("o_custkey",))),
            ("order_hashdiff", ("o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate",
                                "o_orderpriority", "o_clerk", "o_shippriority", "o_comment")),
            link_keys=(("link_customer_order_hk", ("customer_hk", "order_hk")),),
            valid_view="stg_orders_valid_keys", valid_key="o_orderkey",
        ),
        StageSpec(
            "stage_lineitem", "lineitem", "LINEITEM_SOURCE",
            (("lineitem_hk", ("l_orderkey", "l_linenumber")), ("order_hk", ("l_orderkey",))),
            ("lineitem_hashdiff", ("l_partkey", "l_suppkey", "l_quantity", "l_extendedprice",
                                   "l_discount", "l_tax", "l_returnflag", "l_linestatus",
                                   "l_shipdate", "l_commitdate", "l_receiptdate",
                                   "l_shipinstruct", "l_shipmode", "l_comment")),
            link_keys=(("link_order_lineitem_hk", ("order_hk", "lineitem_hk")),),
            valid_view="stg_lineitem_valid_keys", valid_key="l_orderkey",
        ),
        StageSpec(
            "stage_part", "part", "PART_SOURCE",
            (("part_hk", ("p_partkey",)),),
            ("part_hashdiff", ("p_name", "p_mfgr", "p_brand", "p_type", "p_size",
                               "p_container", "p_retailprice", "p_comment")),
            valid_view="stg_part_valid_keys", valid_key="p_partkey",
        ),
        StageSpec(
            "stage_supplier", "supplier", "SUPPLIER_SOURCE",
            (("supplier_hk", ("s_suppkey",)),),
            ("supplier_hashdiff", ("s_name", "s_address", "s_nationkey", "s_phone",
                                   "s_acctbal", "s_comment")),
            valid_view="stg_supplier_valid_keys", valid_key="s_suppkey",
        ),
        StageSpec(
            "stage_partsupp", "partsupp", "PARTSUPP_SOURCE",
            (("part_hk", ("ps_partkey",)), ("supplier_hk", ("ps_suppkey",))),
            ("partsupp_hashdiff", ("ps_availqty", "ps_supplycost", "ps_comment")),
            link_keys=(("link_part_supplier_hk", ("part_hk", "supplier_hk")),),
            valid_view="stg_partsupp_valid_keys", valid_key="ps_partkey",
        ),
        StageSpec(
            "stage_nation", "nation", "NATION_SOURCE",
            (("nation_hk", ("n_nationkey",)), ("region_hk", ("n_regionkey",))),
            ("nation_hashdiff", ("n_name", "n_comment")),
            valid_view="stg_nation_valid_keys", valid_key="n_nationkey", valid_placeholder=None,
        ),
        StageSpec(
            "stage_region", "region", "REGION_SOURCE",
            (("region_hk", ("r_regionkey",)),),
            ("region_hashdiff", ("r_name", "r_comment")),
            valid_view="stg_region_valid_keys", valid_key="r_regionkey", valid_placeholder=None,
        ),
    )
}
STAGE_OF_FEED = {s.feed: s.name for s in STAGES.values()}

# ------------------------------------------------------------------ hubs


@dataclass(frozen=True)
class HubSpec:
    name: str
    stage: str
    nk_cols: tuple[str, ...]
    hk: str
    nk_name: str
    rsrc: str | None = None
    rebuilt: bool = False


HUBS: dict[str, HubSpec] = {
    h.name: h
    for h in (
        HubSpec("hub_customer", "stage_customer", ("c_custkey",), "customer_hk", "customer_nk"),
        HubSpec("hub_order", "stage_orders", ("o_orderkey",), "order_hk", "order_nk", "ORDER_SOURCE"),
        HubSpec("hub_part", "stage_part", ("p_partkey",), "part_hk", "part_nk"),
        HubSpec("hub_supplier", "stage_supplier", ("s_suppkey",), "supplier_hk", "supplier_nk"),
        HubSpec("hub_nation", "stage_nation", ("n_nationkey",), "nation_hk", "nation_nk"),
        HubSpec("hub_region", "stage_region", ("r_regionkey",), "region_hk", "region_nk"),
        # Rebuilt from the newest batch; its text key is "<order>-<line>".
        HubSpec("hub_lineitem", "stage_lineitem", ("l_orderkey", "l_linenumber"), "lineitem_hk",
                "lineitem_nk", "LINEITEM_SOURCE", rebuilt=True),
    )
}

# ----------------------------------------------------------------- links


@dataclass(frozen=True)
class LinkSpec:
    name: str
    stage: str
    nk_cols: tuple[str, ...]
    nk_names: tuple[str, ...]
    parents: tuple[tuple[str, tuple[str, ...]], ...]
    hk: str
    rsrc: str
    # Parent hash key column -> hub holding it, for orphan checks.
    parent_hubs: tuple[tuple[str, str], ...] = ()


LINKS: dict[str, LinkSpec] = {
    link.name: link
    for link in (
        LinkSpec("link_customer_order", "stage_orders", ("o_custkey", "o_orderkey"),
                 ("customer_nk", "order_nk"),
                 (("customer_hk", ("o_custkey",)), ("order_hk", ("o_orderkey",))),
                 "link_customer_order_hk", "ORDER_SOURCE",
                 (("customer_hk", "hub_customer"), ("order_hk", "hub_order"))),
        LinkSpec("link_order_lineitem", "stage_lineitem", ("l_orderkey", "l_linenumber"),
                 ("l_orderkey", "l_linenumber"),
                 (("order_hk", ("l_orderkey",)), ("lineitem_hk", ("l_orderkey", "l_linenumber"))),
                 "link_order_lineitem_hk", "LINEITEM_SOURCE",
                 (("order_hk", "hub_order"), ("lineitem_hk", "hub_lineitem"))),
        LinkSpec("link_part_supplier", "stage_partsupp", ("ps_partkey", "ps_suppkey"),
                 ("part_nk", "supplier_nk"),
                 (("part_hk", ("ps_partkey",)), ("supplier_hk", ("ps_suppkey",))),
                 "link_part_supplier_hk", "PARTSUPP_SOURCE",
                 (("part_hk", "hub_part"), ("supplier_hk", "hub_supplier"))),
        LinkSpec("link_nation_region", "stage_nation", ("n_nationkey", "n_regionkey"),
                 ("nation_nk", "region_nk"),
                 (("nation_hk", ("n_nationkey",)), ("region_hk", ("n_regionkey",))),
                 "link_nation_region_hk", "NATION_SOURCE",
                 (("nation_hk", "hub_nation"), ("region_hk", "hub_region"))),
    )
}

# The customer-nation link looks its nation up in the nation hub.
LINK_CUSTOMER_NATION = "link_customer_nation"
LINK_CUSTOMER_NATION_PARENTS = (("customer_hk", "hub_customer"), ("nation_hk", "hub_nation"))

# ------------------------------------------------------------ satellites

VALID = "valid"        # key present and not the -1 placeholder
PRESENT_KEY = "key"    # key present; -1 kept
ANY_KEY = "hk"         # hash key present: at least one key part present


@dataclass(frozen=True)
class SatSpec:
    name: str
    stage: str
    hk: str
    key_cols: tuple[str, ...]
    diff: str
    payload: tuple[str, ...]
    rsrc: str
    key_filter: str = VALID
    rebuilt: bool = False
    one_per_load: bool = False  # one row per key and load time

    @property
    def columns(self) -> list[str]:
        return [self.hk, *self.key_cols, self.diff, "load_ts", "rsrc", *self.payload]


def _sat(name: str, stage: str, hk: str, key_cols: tuple[str, ...], key_filter: str = VALID,
         rebuilt: bool = False, one_per_load: bool = False) -> SatSpec:
    spec = STAGES[stage]
    return SatSpec(name, stage, hk, key_cols, spec.diff[0], spec.diff[1], spec.rsrc,
                   key_filter, rebuilt, one_per_load)


SATS: dict[str, SatSpec] = {
    s.name: s
    for s in (
        _sat("sat_customer", "stage_customer", "customer_hk", ("c_custkey",)),
        _sat("sat_order", "stage_orders", "order_hk", ("o_orderkey",)),
        _sat("sat_part", "stage_part", "part_hk", ("p_partkey",)),
        _sat("sat_supplier", "stage_supplier", "supplier_hk", ("s_suppkey",)),
        _sat("sat_partsupp", "stage_partsupp", "link_part_supplier_hk", ("ps_partkey", "ps_suppkey")),
        _sat("sat_nation", "stage_nation", "nation_hk", ("n_nationkey",), PRESENT_KEY),
        _sat("sat_region", "stage_region", "region_hk", ("r_regionkey",), PRESENT_KEY),
        _sat("link_sat_partsupp", "stage_partsupp", "link_part_supplier_hk",
             ("ps_partkey", "ps_suppkey"), ANY_KEY, one_per_load=True),
        _sat("sat_lineitem_details", "stage_lineitem", "lineitem_hk",
             ("l_orderkey", "l_linenumber"), VALID, rebuilt=True),
    )
}

SAT_CUSTOMER_STATUS = "sat_customer_status"
SAT_CUSTOMER_TRACKING = "sat_customer_tracking"

# ------------------------------------------------------------ the catalog


@dataclass(frozen=True)
class Dataset:
    name: str
    layer: str
    materialization: str
    kind: str = field(default="")


def _kind(name: str) -> str:
    for prefix in ("hub_", "sat_", "link_"):
        if name.startswith(prefix):
            return prefix[:-1]
    return ""


INCREMENTAL = (
    "hub_customer", "hub_order", "hub_part", "hub_supplier", "hub_nation", "hub_region",
    "link_customer_order", "link_order_lineitem", "link_part_supplier", "link_nation_region",
    "link_customer_nation",
    "sat_customer", "sat_order", "sat_part", "sat_supplier", "sat_partsupp", "sat_nation",
    "sat_region", "link_sat_partsupp", "sat_customer_status", "sat_customer_tracking",
)
REBUILT_VAULT = ("hub_lineitem", "sat_lineitem_details")
BUSINESS_VAULT = (
    "bdv_customer_actual", "bdv_order_actual", "bdv_lineitem_actual", "bdv_part_actual",
    "bdv_supplier_actual", "bdv_partsupp_actual", "bdv_nation_region_actual",
)
MARTS = ("dim_customer", "dim_supplier", "dim_part", "dim_date", "fact_lineitem",
         "fact_line_item_summary")
# Datasets a full load produces after the stages: hubs, links, satellites,
# current views, dimensions and facts.
VAULT_AND_MARTS = INCREMENTAL + REBUILT_VAULT + BUSINESS_VAULT + MARTS

LAYERS = ("stage", "raw_vault", "business_vault", "consumption", "other")


def catalog() -> list[Dataset]:
    """Every dataset a run materializes, with its layer and materialization."""
    out = [Dataset(s, "stage", "table") for s in STAGES]
    for name in INCREMENTAL:
        out.append(Dataset(name, "raw_vault", "incremental", _kind(name)))
    for name in REBUILT_VAULT:
        out.append(Dataset(name, "raw_vault", "table", _kind(name)))
    out += [Dataset(n, "business_vault", "view") for n in BUSINESS_VAULT]
    out += [Dataset(n, "consumption", "table") for n in MARTS]
    out += [Dataset(s.valid_view, "other", "view") for s in STAGES.values()]
    return out


def report_sort_key(ds: Dataset) -> tuple:
    """Layer in pipeline order; in the raw vault hubs, then satellites, then links; then name."""
    kind_rank = {"hub": 0, "sat": 1, "link": 2}.get(ds.kind, 3) if ds.layer == "raw_vault" else 0
    return (LAYERS.index(ds.layer), kind_rank, ds.name)


def bucket_key(name: str) -> str | None:
    """The hash key by which an incremental dataset is stored."""
    if name in HUBS:
        return HUBS[name].hk
    if name in LINKS:
        return LINKS[name].hk
    if name in SATS:
        return SATS[name].hk
    return {LINK_CUSTOMER_NATION: "customer_nation_pk", SAT_CUSTOMER_STATUS: "customer_hk", SAT_CUSTOMER_TRACKING: "customer_hk"}.get(name)


#: Satellites whose newest rows are also kept on their own.
VERSIONED = tuple(name for name, spec in SATS.items() if not spec.rebuilt)

#: What each dataset reads of the others.
READS: dict[str, tuple[str, ...]] = {
    **{spec.valid_view: (name,) for name, spec in STAGES.items()},
    **{name: (spec.stage,) for group in (HUBS, LINKS, SATS) for name, spec in group.items()},
    SAT_CUSTOMER_STATUS: ("stage_customer",), SAT_CUSTOMER_TRACKING: ("stage_customer",), LINK_CUSTOMER_NATION: ("stage_customer", "hub_nation"),
    "bdv_customer_actual": ("hub_customer", "sat_customer", SAT_CUSTOMER_TRACKING),
    "bdv_order_actual": ("hub_order", "sat_order"), "bdv_part_actual": ("hub_part", "sat_part"), "bdv_supplier_actual": ("hub_supplier", "sat_supplier"),
    "bdv_lineitem_actual": ("hub_lineitem", "sat_lineitem_details"),
    "bdv_partsupp_actual": ("link_part_supplier", "hub_part", "hub_supplier", "link_sat_partsupp"),
    "bdv_nation_region_actual": ("hub_nation", "link_nation_region", "sat_nation", "sat_region"),
    "dim_customer": ("bdv_customer_actual", "bdv_nation_region_actual"), "dim_supplier": ("bdv_supplier_actual", "bdv_nation_region_actual"),
    "dim_part": ("bdv_part_actual",), "fact_line_item_summary": ("bdv_lineitem_actual",),
    "fact_lineitem": ("bdv_lineitem_actual", "bdv_order_actual", "dim_customer", "dim_supplier", "dim_part"),
}


def natural_keys(name: str) -> list[str]:
    """The columns of a vault table or mart that hold its natural key; for links those of both parents."""
    if name in HUBS:
        return [HUBS[name].nk_name]
    if name in LINKS:
        return list(LINKS[name].nk_names or LINKS[name].nk_cols)
    if name in SATS:
        return list(SATS[name].key_cols)
    return {
        LINK_CUSTOMER_NATION: ["customer_nk", "nation_nk"], SAT_CUSTOMER_STATUS: ["c_custkey"], SAT_CUSTOMER_TRACKING: ["c_custkey"],
        "dim_customer": ["customer_nk"], "dim_supplier": ["supplier_nk"], "dim_part": ["part_nk"], "dim_date": ["date_key"],
        "fact_lineitem": ["l_orderkey", "l_linenumber"], "fact_line_item_summary": ["l_returnflag", "l_linestatus"],
    }[name]
