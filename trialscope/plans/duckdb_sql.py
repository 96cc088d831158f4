"""Reference SQL of the batch queries, for DuckDB over the same tables
registered as views under their names (``trial_events``,
``event_landing``, ``goal_definitions``, ``module_definitions``,
``activation_snapshot``).

Each statement states what a query returns in plain SQL, independently of
the Spark plan, and the tests compare the two.  Queries whose result
depends on random draws or on model fitting have no statement here.
"""

from __future__ import annotations

TS = "'%Y-%m-%d %H:%M:%S'"


def _parsed(source: str, strip: bool = True) -> str:
    label = r"lower(regexp_replace(converted, '^\s+|\s+$', '', 'g'))" if strip else "lower(converted)"
    return f"""
    select organization_id, activity_name,
           try_strptime("timestamp", {TS}) as ts,
           case {label} when 'true' then 1 when 'false' then 0 end as converted,
           try_strptime(converted_at, {TS}) as converted_at,
           try_strptime(trial_start, {TS}) as trial_start,
           try_strptime(trial_end, {TS}) as trial_end
    from {source}"""


def _clean(source: str, strip: bool = True) -> str:
    return f"""
    select distinct * from ({_parsed(source, strip)}) p
    where converted is not null and organization_id is not null and activity_name is not null
      and ts is not null and trial_start is not null and trial_end is not null
      and ts between trial_start and trial_end"""


ELAPSED_DAY = "cast(floor((epoch_us(ts) - epoch_us(trial_start)) / 86400000000.0) as integer)"

STRICT_EVENTS = f"""
    select organization_id, activity_name, ts as "timestamp", converted, converted_at, trial_start, trial_end,
           true as in_trial_window, {ELAPSED_DAY} as trial_day, cast(ts as date) as event_date
    from ({_clean('trial_events')}) c"""

LENIENT_EVENTS = f"""
    select organization_id, activity_name, ts as "timestamp", converted, converted_at, trial_start, trial_end,
           {ELAPSED_DAY} as trial_day
    from ({_clean('trial_events')}) c"""


def _staged(source: str) -> str:
    return f"""
    select organization_id, activity_name, ts as event_ts, converted, converted_at, trial_start, trial_end,
           cast(ts as date) as event_date,
           cast(date_diff('day', cast(trial_start as date), cast(ts as date)) as integer) as trial_day
    from ({_clean(source, strip=False)}) c"""


STAGED_EVENTS = _staged("trial_events")

ORG_FEATURES = f"""
    select organization_id, max(converted) as converted, min(trial_start) as trial_start,
           max(trial_end) as trial_end, max(converted_at) as converted_at,
           cast(count(*) as bigint) as total_events,
           cast(count(distinct activity_name) as bigint) as unique_activities,
           cast(count(distinct event_date) as bigint) as active_days,
           cast(count(distinct activity_name) as bigint) as module_breadth
    from ({STRICT_EVENTS}) e group by organization_id"""

MODULE_PAIRS = "select distinct module_name, activity_name from module_definitions"
GOAL_PAIRS = "select distinct goal_name, activity_name from goal_definitions"

ORG_LEVEL_METRICS = f"""
    with ev as ({LENIENT_EVENTS}),
    mods as (
        select e.organization_id, count(distinct m.module_name) as module_breadth
        from ev e join ({MODULE_PAIRS}) m on e.activity_name = m.activity_name
        group by e.organization_id)
    select organization_id, max(converted) as converted, min(trial_start) as trial_start,
           max(converted_at) as converted_at, cast(count(*) as bigint) as total_events,
           cast(count(distinct trial_day) as bigint) as active_days,
           cast(count(distinct activity_name) as bigint) as unique_activities,
           cast(count(*) as double) / greatest(count(distinct trial_day), 1) as events_per_active_day,
           (epoch_us(max(converted_at)) - epoch_us(min(trial_start))) / 1e6 / 86400.0 as time_to_convert_days,
           cast(count(distinct trial_day) >= 2 as integer) as is_multi_day_active,
           cast(coalesce(any_value(mods.module_breadth), 0) as integer) as module_breadth
    from ev left join mods using (organization_id)
    group by organization_id"""

CONTINGENCY = f"""
    with ev as ({STRICT_EVENTS}),
    orgs as (select organization_id, max(converted) as y from ev group by 1),
    pairs as (select distinct organization_id, activity_name from ev),
    tot as (select count(*) as n, sum(y) as c from orgs)
    select p.activity_name,
           cast(count_if(o.y = 1) as bigint) as a,
           cast(count_if(o.y = 0) as bigint) as b,
           cast(any_value(tot.c) - count_if(o.y = 1) as bigint) as c,
           cast(any_value(tot.n) - any_value(tot.c) - count_if(o.y = 0) as bigint) as d
    from pairs p join orgs o using (organization_id), tot
    group by p.activity_name"""

LIFT = f"""
    select activity_name, cast(a + b as bigint) as orgs_with_activity,
           (a + b) / (a + b + c + d) as coverage_rate,
           a / (a + b) as conv_rate_with_activity,
           case when c + d = 0 then 0.0 else c / (c + d) end as conv_rate_without_activity,
           (a / (a + b)) / greatest(case when c + d = 0 then 0.0 else c / (c + d) end, 1e-9) as lift
    from ({CONTINGENCY}) t"""

FISHER = f"""
    with cells as ({CONTINGENCY}),
    t as (select activity_name, a, b, c, d, a + b as n, a + c as k, a + b + c + d as nn from cells),
    lp as (
        select t.activity_name, t.a, x,
               lgamma(k + 1) - lgamma(x + 1) - lgamma(k - x + 1)
             + lgamma(nn - k + 1) - lgamma(n - x + 1) - lgamma(nn - k - n + x + 1)
             - lgamma(nn + 1) + lgamma(n + 1) + lgamma(nn - n + 1) as logp
        from t, generate_series(greatest(0, n + k - nn), least(n, k)) g(x)),
    obs as (select activity_name, max(case when x = a then logp end) as lo from lp group by 1),
    pv as (
        select lp.activity_name, least(1.0, sum(case when logp <= obs.lo + ln(1 + 1e-7) then exp(logp) else 0 end)) as p_value
        from lp join obs using (activity_name) group by lp.activity_name)
    select t.activity_name,
           case when n = 0 or c + d = 0 or k = 0 or b + d = 0 then null
                when cast(b as double) * c = 0 then 'Infinity'::double
                else (cast(a as double) * d) / (cast(b as double) * c) end as odds_ratio,
           pv.p_value
    from t join pv using (activity_name)"""

BH = f"""
    with f as ({FISHER}),
    r as (select *, row_number() over (order by p_value, activity_name) as j, count(*) over () as m from f)
    select activity_name, p_value,
           least(1.0, min(p_value * m / j) over (order by j desc rows between unbounded preceding and current row)) as p_value_adj_bh
    from r"""


def _sig10(col: str) -> str:
    return f"case when {col} = 0 then 0 else round({col}, cast(9 - floor(log10(abs({col}))) as integer)) end"


DRIVER_TABLE = f"""
    with l as ({LIFT}), f as ({FISHER}), b as ({BH})
    select l.activity_name, l.orgs_with_activity, l.coverage_rate, l.conv_rate_with_activity,
           l.conv_rate_without_activity, l.lift, f.odds_ratio, f.p_value, b.p_value_adj_bh,
           cast(row_number() over (order by {_sig10('b.p_value_adj_bh')}, l.lift desc, l.activity_name) as integer) as rank
    from l join f using (activity_name) join b using (activity_name)"""

TOP_DRIVERS = f"""
    select activity_name, lift, p_value, p_value_adj_bh, coverage_rate, rank
    from ({DRIVER_TABLE}) d where rank <= 15"""

TOP_BY_LIFT = f"""
    select * from (
        select activity_name, lift, cast(row_number() over (order by lift desc, activity_name) as integer) as rank
        from ({LIFT}) l) where rank <= 12"""


def _goal_sets(events: str) -> str:
    return f"""
    select e.organization_id, max(e.converted) as converted,
           coalesce(list(distinct g.goal_name) filter (where g.goal_name is not null), []::varchar[]) as done
    from ({events}) e left join ({GOAL_PAIRS}) g on e.activity_name = g.activity_name
    group by e.organization_id"""


def _activation(events: str) -> str:
    return f"""
    with s as ({_goal_sets(events)}),
    names as (select distinct goal_name from goal_definitions),
    ng as (select count(*) as n from names)
    select s.organization_id, s.converted,
           cast(len(list_intersect(s.done, (select list(goal_name) from names))) as integer) as goals_completed,
           cast(len(list_intersect(s.done, (select list(goal_name) from names))) = any_value(ng.n) as integer) as is_activated
    from s, ng group by s.organization_id, s.converted, s.done"""


TRIAL_GOALS = f"""
    with s as ({_goal_sets(STAGED_EVENTS)}), names as (select distinct goal_name from goal_definitions)
    select s.organization_id, names.goal_name, s.converted,
           cast(coalesce(list_contains(s.done, names.goal_name), false) as integer) as completed
    from s, names"""

GOAL_LIFT = f"""
    with s as ({_goal_sets(STRICT_EVENTS)}),
    names as (select distinct goal_name from goal_definitions),
    ng as (select count(*) as n from names),
    long as (
        select names.goal_name, s.converted, coalesce(list_contains(s.done, names.goal_name), false) as hit from s, names
        union all
        select 'is_activated', s.converted, len(list_intersect(s.done, (select list(goal_name) from names))) = ng.n from s, ng),
    agg as (
        select goal_name, count(*) as n, count_if(hit) as nh,
               sum(case when hit then converted end) as ch, sum(case when not hit then converted end) as cm
        from long group by goal_name)
    select goal_name, nh / n as completion_rate,
           case when nh > 0 then ch / nh end as conv_rate_when_completed,
           case when n - nh > 0 then cm / (n - nh) end as conv_rate_when_not_completed,
           case when nh > 0 and n - nh > 0 then (ch / nh) / greatest(cm / (n - nh), 1e-9) end as lift
    from agg"""

GOAL_EVIDENCE = f"""
    with d as ({DRIVER_TABLE}),
    m as (
        select g.goal_name, d.*, row_number() over (partition by g.goal_name
               order by {_sig10('d.p_value_adj_bh')}, d.lift desc, d.activity_name) as pos
        from ({GOAL_PAIRS}) g join d on g.activity_name = d.activity_name)
    select n.goal_name, m.activity_name, m.lift, m.p_value, m.p_value_adj_bh, m.coverage_rate
    from (select distinct goal_name from goal_definitions) n left join m on n.goal_name = m.goal_name and m.pos = 1"""

GOAL_SUMMARY = f"""
    select l.*, e.activity_name as activity_evidence__activity_name, e.lift as activity_evidence__lift,
           e.p_value as activity_evidence__p_value, e.p_value_adj_bh as activity_evidence__p_value_adj_bh,
           e.coverage_rate as activity_evidence__coverage_rate
    from ({GOAL_LIFT}) l left join ({GOAL_EVIDENCE}) e using (goal_name)"""

ACTIVITY_COUNT_MATRIX = f"""
    with ev as ({STRICT_EVENTS}),
    orgs as (select distinct organization_id from ev),
    acts as (select distinct activity_name from ev),
    cnt as (select organization_id, activity_name, count(*) as n from ev group by 1, 2)
    select o.organization_id, a.activity_name, cast(coalesce(cnt.n, 0) as bigint) as event_count,
           cast(coalesce(cnt.n, 0) > 0 as integer) as did
    from orgs o cross join acts a left join cnt using (organization_id, activity_name)"""

MODULE_USAGE_FLAGS = f"""
    with ev as ({LENIENT_EVENTS}),
    used as (select distinct e.organization_id, m.module_name from ev e join ({MODULE_PAIRS}) m using (activity_name))
    select o.organization_id, n.module_name, cast(u.module_name is not null as integer) as used
    from (select distinct organization_id from ev) o
    cross join (select distinct module_name from module_definitions) n
    left join used u on u.organization_id = o.organization_id and u.module_name = n.module_name"""

MODULE_ADOPTION = f"""
    with f as ({MODULE_USAGE_FLAGS}), m as ({ORG_LEVEL_METRICS})
    select 'used_' || f.module_name as module, m.converted, avg(f.used) as used
    from f join m using (organization_id) group by 1, 2"""

DATA_QUALITY = f"""
    with ev as ({STRICT_EVENTS}), o as ({ORG_FEATURES})
    select 'rows_clean' as metric, cast(count(*) as double) as value from ev
    union all select 'organizations', cast(count(*) as double) from o
    union all select 'activities', cast(count(distinct activity_name) as double) from ev
    union all select 'overall_conversion_rate', avg(converted) from o"""

SUMMARY = f"""
    with m as ({ORG_LEVEL_METRICS})
    select 'organizations' as metric, cast(count(*) as double) as value from m
    union all select 'events', cast(sum(total_events) as double) from m
    union all select 'conversion_rate', avg(converted) from m
    union all select 'share_multi_day_active', avg(is_multi_day_active) from m
    union all select 'median_time_to_convert_days', median(time_to_convert_days) filter (where converted = 1) from m
    union all select 'median_events_per_org', cast(median(total_events) as double) from m
    union all select 'median_active_days_per_org', cast(median(active_days) as double) from m
    union all select 'median_module_breadth', cast(median(module_breadth) as double) from m"""

TTC_DISTRIBUTION = f"""
    select organization_id, time_to_convert_days from ({ORG_LEVEL_METRICS}) m
    where converted = 1 and time_to_convert_days is not null"""

TTC_HISTOGRAM = f"""
    with d as ({TTC_DISTRIBUTION}),
    r as (select min(time_to_convert_days) as lo0, max(time_to_convert_days) as hi0 from d),
    b as (select case when lo0 = hi0 then lo0 - 0.5 else lo0 end as lo,
                 case when lo0 = hi0 then hi0 + 0.5 else hi0 end as hi from r where lo0 is not null),
    bins as (select cast(k as integer) as bin, lo + k * (hi - lo) / 20 as bin_start, lo + (k + 1) * (hi - lo) / 20 as bin_end
             from b, range(20) t(k)),
    c as (select least(greatest(cast(floor((time_to_convert_days - lo) / ((hi - lo) / 20)) as integer), 0), 19) as bin, count(*) as n
          from d, b group by 1)
    select bins.bin, bin_start, bin_end, cast(coalesce(c.n, 0) as bigint) as converters from bins left join c using (bin)"""

FIRST_USE = f"""
    with ev as ({LENIENT_EVENTS}),
    labels as (select organization_id, max(converted) as converted from ev group by 1),
    firsts as (
        select organization_id, activity_name, min(trial_day) as first_day,
               min((epoch_us("timestamp") - epoch_us(trial_start)) / 1e6 / 86400.0) as first_days
        from ev group by 1, 2)
    select f.activity_name, l.converted, count(*) as orgs,
           median(first_day) as median_first_use_trial_day, avg(first_day) as mean_first_use_trial_day,
           median(first_days) as median_days_to_first_use, avg(first_days) as mean_days_to_first_use
    from firsts f join labels l using (organization_id) group by 1, 2"""

GOAL_CURVE = f"""
    with ev as ({STRICT_EVENTS}),
    names as (select distinct goal_name from goal_definitions where goal_name is not null),
    per_goal as (
        select e.organization_id, g.goal_name, min(e.trial_day) as day
        from ev e join ({GOAL_PAIRS}) g on e.activity_name = g.activity_name
        where g.goal_name in (select goal_name from names)
        group by 1, 2),
    activated as (
        select organization_id, max(day) as day from per_goal group by 1
        having count(*) = (select count(*) from names)),
    done as (select goal_name, day from per_goal union all select 'is_activated', day from activated),
    totals as (select count(distinct organization_id) as n, max(trial_day) as last_day from ev),
    grid as (
        select g.goal_name, cast(d.k as integer) as trial_day, t.n
        from (select goal_name from names union all select 'is_activated') g, totals t,
             range(0, t.last_day + 1) d(k)),
    filled as (
        select grid.goal_name, grid.trial_day, grid.n,
               (select count(*) from done where done.goal_name = grid.goal_name and done.day = grid.trial_day) as newly
        from grid)
    select goal_name, trial_day, newly as newly_completed,
           sum(newly) over (partition by goal_name order by trial_day) as orgs_completed,
           sum(newly) over (partition by goal_name order by trial_day) / n as completion_share
    from filled"""

RETENTION = f"""
    with ev as ({LENIENT_EVENTS}),
    labels as (select organization_id, max(converted) as converted from ev group by 1),
    weeks as (select distinct organization_id, activity_name, cast(floor(trial_day / 7) as integer) as w from ev),
    ends as (
        select organization_id, max(floor(floor((epoch_us(trial_end) - epoch_us(trial_start)) / 86400000000) / 7)) as last
        from ev group by 1),
    firsts as (select organization_id, activity_name, min(w) as w0 from weeks group by 1, 2),
    offs as (
        select w.activity_name, l.converted, w.w - f.w0 as k
        from weeks w join firsts f using (organization_id, activity_name) join labels l using (organization_id)),
    counts as (select activity_name, converted, k, count(*) as n from offs group by 1, 2, 3),
    base as (
        select f.activity_name, l.converted, c.k, count(*) as adopters
        from firsts f join labels l using (organization_id) join ends e using (organization_id)
        join (select distinct k from counts where k >= 1) c on f.w0 + c.k <= e.last
        group by 1, 2, 3)
    select c.activity_name, c.converted, cast(c.k as integer) as weeks_since_first_use,
           b.adopters, c.n as retained_orgs, c.n / b.adopters as retention_rate
    from counts c join base b using (activity_name, converted, k) where c.k >= 1"""

ACTIVATION_WEEK = f"""
    with ev as ({STRICT_EVENTS}),
    names as (select distinct goal_name from goal_definitions where goal_name is not null),
    labels as (select organization_id, max(converted) as converted from ev group by 1),
    per_goal as (
        select e.organization_id, g.goal_name, min(e.trial_day) as day
        from ev e join ({GOAL_PAIRS}) g on e.activity_name = g.activity_name
        where g.goal_name in (select goal_name from names)
        group by 1, 2),
    activated as (
        select organization_id, max(day) as day from per_goal group by 1
        having count(*) = (select count(*) from names))
    select cast(floor(a.day / 7) as integer) as activation_week, count(*) as organizations,
           sum(l.converted) as converters, avg(l.converted) as conversion_rate
    from labels l left join activated a using (organization_id) group by 1"""

TRIAL_DAY_RATE = f"""
    with ev as ({LENIENT_EVENTS})
    select trial_day, count(distinct organization_id) / greatest((select count(distinct organization_id) from ev), 1) as active
    from ev group by trial_day"""

ACTIVITY_VOLUME = f"""
    select activity_name, cast(count(*) as bigint) as event_count from ({LENIENT_EVENTS}) e group by 1"""

TOP_BY_VOLUME = f"""
    select * from (select activity_name, event_count,
        cast(row_number() over (order by event_count desc, activity_name) as integer) as rank
        from ({ACTIVITY_VOLUME}) v) where rank <= 12"""

ROW_COUNTS = f"""
    with p as ({_parsed('trial_events')}), c as ({STRICT_EVENTS})
    select 'rows_before_dedupe' as metric, cast(count(*) as bigint) as value from trial_events
    union all select 'rows_after_dedupe', cast(count(*) as bigint) from (select distinct * from p)
    union all select 'rows_after_filters', cast(count(*) as bigint) from c
    union all select 'organizations', cast(count(distinct organization_id) as bigint) from c"""


def _reason(source: str) -> str:
    return fr"""
    select *, case
        when lower(regexp_replace(converted, '^\s+|\s+$', '', 'g')) is null
             or lower(regexp_replace(converted, '^\s+|\s+$', '', 'g')) not in ('true', 'false') then 'bad_label'
        when organization_id is null or activity_name is null
             or try_strptime(trial_start, {TS}) is null or try_strptime(trial_end, {TS}) is null then 'missing_value'
        when try_strptime("timestamp", {TS}) is null then 'bad_timestamp'
        when try_strptime("timestamp", {TS}) < try_strptime(trial_start, {TS})
             or try_strptime("timestamp", {TS}) > try_strptime(trial_end, {TS}) then 'outside_trial'
        end as reason
    from {source}"""


QUARANTINE = f"""
    select organization_id, activity_name, "timestamp", converted, converted_at, trial_start, trial_end,
           cast(loaded_at as timestamp) as loaded_at, reason
    from ({_reason('event_landing')}) r where reason is not null"""

FIRST_ARRIVAL = """
    select organization_id, activity_name, "timestamp", converted, converted_at, trial_start, trial_end,
           cast(min(loaded_at) as timestamp) as first_loaded_at, cast(max(loaded_at) as timestamp) as last_loaded_at,
           cast(count(*) as bigint) as copies
    from event_landing group by all"""

LATENESS = f"""
    with f as ({FIRST_ARRIVAL}),
    l as (select cast(trunc((epoch_us(first_loaded_at) - epoch_us(try_strptime("timestamp", {TS}))) / 86400000000.0) as integer) as lateness_days
          from f where try_strptime("timestamp", {TS}) is not null)
    select lateness_days, cast(count(*) as bigint) as events, count(*) / sum(count(*)) over () as share
    from l group by 1"""

RAW7 = 'organization_id, activity_name, "timestamp", converted, converted_at, trial_start, trial_end'
COMBINED_SOURCE = f"(select {RAW7} from trial_events union all select {RAW7} from event_landing)"

COMBINED_CLEAN = f"""
    select organization_id, activity_name, ts as "timestamp", converted, converted_at, trial_start, trial_end,
           {ELAPSED_DAY} as trial_day
    from ({_clean(COMBINED_SOURCE)}) c"""

LANDING_LENIENT = f"""
    select organization_id, activity_name, ts as "timestamp", converted, converted_at, trial_start, trial_end
    from ({_clean(f'(select {RAW7} from event_landing)')}) c"""

SNAPSHOT_LOAD = """
    select organization_id, cast(converted as integer) as converted,
           cast(goal_roster_built as integer) as goal_roster_built,
           cast(goal_team_sees_roster as integer) as goal_team_sees_roster,
           cast(goal_clock_in_used as integer) as goal_clock_in_used,
           cast(goal_manager_approves as integer) as goal_manager_approves,
           cast(is_activated as integer) as is_activated
    from activation_snapshot"""

_OUTCOMES = f"""
    select organization_id, max(converted) as converted, min(trial_start) as trial_start, max(converted_at) as converted_at
    from ({LENIENT_EVENTS}) e group by 1"""

CONVERSION_CURVE = f"""
    with seen as (select greatest(max("timestamp"), coalesce(max(converted_at), max("timestamp"))) as t from ({LENIENT_EVENTS}) e),
    o as (
        select cast(date_trunc('month', trial_start) as date) as cohort_month, converted,
               greatest(0, cast(floor((epoch_us(case when converted = 1 then converted_at else t end) - epoch_us(trial_start))
                   / 86400000000.0) as integer)) as day
        from ({_OUTCOMES}) x, seen where converted = 0 or converted_at is not null),
    d as (select distinct cohort_month, day from o where converted = 1),
    r as (
        select d.cohort_month, d.day, cast(count(*) as bigint) as at_risk,
               cast(count_if(o.day = d.day and o.converted = 1) as bigint) as converters
        from d join o on o.cohort_month = d.cohort_month and o.day >= d.day group by 1, 2)
    select r.*, 1 - (select product(1 - q.converters / q.at_risk) from r q
                     where q.cohort_month = r.cohort_month and q.day <= r.day) as cumulative_conversion
    from r"""

TRANSITIONS = f"""
    with e as (select distinct organization_id, activity_name, "timestamp" as ts from ({LENIENT_EVENTS}) x),
    t as (
        select organization_id, activity_name as from_activity, epoch(ts) as at,
               lead(activity_name) over w as to_activity, epoch(lead(ts) over w) - epoch(ts) as gap
        from e window w as (partition by organization_id order by ts, activity_name)),
    k as (select * from t where to_activity is not null),
    orgs as (
        select from_activity, to_activity, count(*) as organizations, avg(o.converted) as conversion_rate
        from (select distinct organization_id, from_activity, to_activity from k) p join ({_OUTCOMES}) o using (organization_id)
        group by 1, 2)
    select from_activity, to_activity, cast(count(*) as bigint) as transitions,
           count(*) / sum(count(*)) over (partition by from_activity) as share,
           cast(any_value(organizations) as bigint) as organizations, avg(gap) as mean_gap_seconds,
           any_value(conversion_rate) as conversion_rate
    from k join orgs using (from_activity, to_activity) group by 1, 2"""

HEALTH_DAILY = f"""
    with e as (select * from ({LENIENT_EVENTS}) x),
    b as (select organization_id, min(trial_start) as s, max(trial_end) as t from e group by 1),
    d as (
        select organization_id, activity_name, cast(floor((epoch_us("timestamp") - epoch_us(s)) / 86400000000.0) as integer) as day
        from e join b using (organization_id)),
    g as (
        select organization_id, cast(unnest(range(0, cast(floor((epoch_us(t) - epoch_us(s)) / 86400000000.0) as bigint) + 1)) as integer)
               as trial_day from b)
    select g.organization_id, trial_day, cast(count(case when day = trial_day then 1 end) as bigint) as events,
           cast(count(day) as bigint) as events_to_date, cast(count(distinct day) as bigint) as active_days_to_date,
           cast(count(distinct d.activity_name) as bigint) as activities_to_date,
           cast((select count(distinct p.goal_name) from goal_definitions p join d q on q.activity_name = p.activity_name
                 where q.organization_id = g.organization_id and q.day <= g.trial_day) as integer) as goals_completed,
           cast(trial_day - max(day) as integer) as days_since_active
    from g left join d on d.organization_id = g.organization_id and day <= trial_day group by 1, 2"""

GOAL_PATHS = f"""
    with e as (select * from ({STAGED_EVENTS}) x),
    f as (select organization_id, goal_name, min(event_ts) as reached from e join goal_definitions using (activity_name) group by 1, 2),
    p as (
        select organization_id, max(converted) as converted,
               coalesce((select string_agg(goal_name, ' > ' order by reached, goal_name) from f where f.organization_id = e.organization_id), '') as path,
               (select count(*) from f where f.organization_id = e.organization_id) as k
        from e group by organization_id)
    select path, cast(any_value(k) as integer) as goals_completed, cast(count(*) as bigint) as organizations,
           cast(sum(converted) as bigint) as converters, avg(converted) as conversion_rate
    from p group by path"""

OPEN_GAPS = f"""
    with known as (select {RAW7} from trial_events union all
                   select {RAW7} from event_landing where loaded_at <= timestamptz '2025-07-01 00:00:00+00'),
    e as (select * from ({_clean("known")}) c where ts <= timestamp '2025-07-01'),
    o as (select organization_id, max(trial_end) as trial_end, min(converted_at) as conv, max(ts) as last_event_at from e group by 1),
    r as (
        select o.*, (select count(distinct goal_name) from e join goal_definitions using (activity_name)
                     where e.organization_id = o.organization_id) as k,
               (select coalesce(list(goal_name order by goal_name), []) from (select distinct goal_name from goal_definitions) g
                where goal_name not in (select goal_name from e join goal_definitions using (activity_name)
                                        where e.organization_id = o.organization_id)) as missing_goals
        from o where trial_end >= timestamp '2025-07-01' and (conv is null or conv > timestamp '2025-07-01'))
    select organization_id, trial_end,
           cast(floor((epoch_us(trial_end) - epoch_us(timestamp '2025-07-01')) / 86400000000.0) as integer) as days_left,
           last_event_at, cast(k as integer) as goals_completed, missing_goals
    from r where len(missing_goals) > 0"""

ATTRIBUTE_AUDIT = f"""
    with r as (select {RAW7} from trial_events union all select {RAW7} from event_landing),
    p as (
        select lower(trim(organization_id, ' ' || chr(9))) as organization, organization_id,
               case lower(regexp_replace(converted, '^\\s+|\\s+$', '', 'g')) when 'true' then 1 when 'false' then 0 end as y,
               try_strptime(trial_start, {TS}) as s, try_strptime(trial_end, {TS}) as e, try_strptime(converted_at, {TS}) as c
        from r where organization_id is not null),
    k as (
        select organization, cast(count(*) as bigint) as row_count, count(distinct organization_id) as spellings,
               count(distinct y) as labels, count(distinct s) as trial_starts, count(distinct e) as trial_ends,
               count(distinct c) as conversion_times
        from p group by 1)
    select *, list_filter([case when spellings > 1 then 'spellings' end, case when labels > 1 then 'labels' end,
               case when trial_starts > 1 then 'trial_starts' end, case when trial_ends > 1 then 'trial_ends' end,
               case when conversion_times > 1 then 'conversion_times' end], lambda x: x is not null) as conflicts
    from k"""

ACTIVATION_ALERTS = f"""
    with s as (select organization_id, goal_name from ({STAGED_EVENTS}) x join goal_definitions using (activity_name) group by 1, 2),
    l as (
        select l.*, case lower(converted) when 'true' then 1 when 'false' then 0 end as y, try_strptime("timestamp", {TS}) as ts
        from event_landing l),
    k as (
        select organization_id, goal_name, min(loaded_at) as done
        from l join goal_definitions using (activity_name)
        where y is not null and ts between try_strptime(trial_start, {TS}) and try_strptime(trial_end, {TS})
          and (organization_id, goal_name) not in (select (organization_id, goal_name) from s) and organization_id is not null
        group by 1, 2)
    select organization_id, max(done) as alerted_at, arg_min(goal_name, (-epoch_us(done), goal_name)) as completing_goal
    from k group by 1
    having count(*) + (select count(*) from s where s.organization_id = k.organization_id)
         = (select count(distinct goal_name) from goal_definitions)"""

REFERENCE_SQL: dict[str, str] = {
    "clean_events_strict": STRICT_EVENTS,
    "clean_events_lenient": LENIENT_EVENTS,
    "stg_trial_events": STAGED_EVENTS,
    "cleaning_row_counts": ROW_COUNTS,
    "org_features": ORG_FEATURES,
    "activity_count_matrix": ACTIVITY_COUNT_MATRIX,
    "org_level_metrics": ORG_LEVEL_METRICS,
    "module_usage_flags": MODULE_USAGE_FLAGS,
    "trial_goals": TRIAL_GOALS,
    "trial_activation": _activation(STAGED_EVENTS),
    "trial_marts_build": _activation(STAGED_EVENTS),
    "org_goals_and_activation": _activation(STRICT_EVENTS),
    "goal_conversion_lift": GOAL_LIFT,
    "goal_completion_rates": f"select goal_name, completion_rate from ({GOAL_LIFT}) g",
    "goal_completion_by_trial_day": GOAL_CURVE,
    "conversion_by_activation_week": ACTIVATION_WEEK,
    "conversion_by_goals_completed": f"""
        with a as ({_activation(STRICT_EVENTS)}),
        ng as (select count(distinct goal_name) as n from goal_definitions where goal_name is not null),
        grid as (select cast(k as integer) as goals_completed from ng, range(0, ng.n + 1) t(k)),
        per as (select goals_completed, count(*) as o, sum(converted) as c from a group by 1)
        select g.goals_completed, coalesce(o, 0) as organizations, coalesce(c, 0) as converters,
               coalesce(o, 0) / (select count(*) from a) as share_of_orgs,
               case when o > 0 then c / o end as conversion_rate
        from grid g left join per using (goals_completed)""",
    "conversion_by_activation_fresh": f"""
        select is_activated, cast(count(*) as bigint) as organizations, avg(converted) as conversion_rate
        from ({_activation(STRICT_EVENTS)}) a group by 1""",
    "activity_contingency": CONTINGENCY,
    "activity_lift": LIFT,
    "activity_fisher_exact": FISHER,
    "activity_bh_adjusted_p": BH,
    "activity_driver_table": DRIVER_TABLE,
    "top_drivers": TOP_DRIVERS,
    "top_activities_by_lift": TOP_BY_LIFT,
    "goal_evidence": GOAL_EVIDENCE,
    "goal_summary": GOAL_SUMMARY,
    "driver_analysis": GOAL_SUMMARY,
    "data_quality_summary": DATA_QUALITY,
    "descriptive_summary_metrics": SUMMARY,
    "descriptive_report": SUMMARY,
    "active_day_distribution": f"""
        select active_days, cast(count(*) as bigint) as organizations from ({ORG_LEVEL_METRICS}) m group by 1""",
    "conversion_by_multi_day_flag": f"""
        select is_multi_day_active, avg(converted) as conversion_rate from ({ORG_LEVEL_METRICS}) m group by 1""",
    "conversion_by_module_breadth": f"""
        select module_breadth, avg(converted) as converted from ({ORG_LEVEL_METRICS}) m group by 1""",
    "trial_day_activity_rate": TRIAL_DAY_RATE,
    "activity_time_to_first_use": FIRST_USE,
    "activity_retention_by_trial_week": RETENTION,
    "activity_volume": ACTIVITY_VOLUME,
    "top_activities_by_volume": TOP_BY_VOLUME,
    "module_adoption_by_conversion": MODULE_ADOPTION,
    "time_to_convert_distribution": TTC_DISTRIBUTION,
    "time_to_convert_histogram": TTC_HISTOGRAM,
    "stream_stg_trial_events": _staged(f"(select {RAW7} from event_landing)"),
    "incremental_landing_load": _staged(f"(select {RAW7} from event_landing)"),
    "stream_activity_volume": f"""
        select activity_name, cast(count(*) as bigint) as event_count from ({LANDING_LENIENT}) e group by 1""",
    "stream_activation_upsert": _activation(_staged(COMBINED_SOURCE)),
    "stream_conversion_by_activation": f"""
        select is_activated, cast(count(*) as bigint) as organizations, avg(converted) as conversion_rate
        from ({_activation(_staged(COMBINED_SOURCE))}) a group by 1""",
    "stream_trial_day_activity_rate": f"""
        with ev as ({COMBINED_CLEAN})
        select trial_day, count(distinct organization_id) / greatest((select count(distinct organization_id) from ev), 1) as active
        from ev group by trial_day""",
    "stream_cleaning_outcome_counts": f"""
        with r as ({_reason('event_landing')}),
        clean as (select count(*) as n from r where reason is null),
        kept as (select count(*) as n from ({LANDING_LENIENT}) k)
        select reason as outcome, cast(count(*) as bigint) as rows from r where reason is not null group by 1
        union all select 'kept', cast(n as bigint) from kept where n > 0
        union all select 'duplicate', cast(clean.n - kept.n as bigint) from clean, kept where clean.n - kept.n > 0""",
    "conversion_curve_by_cohort": CONVERSION_CURVE,
    "activity_transitions": TRANSITIONS,
    "trial_health_daily": HEALTH_DAILY,
    "goal_paths": GOAL_PATHS,
    "stream_activation_alerts": ACTIVATION_ALERTS,
    "open_trial_goal_gaps": OPEN_GAPS,
    "organization_attribute_audit": ATTRIBUTE_AUDIT,
}
