-- Every member with all the trucks that it can reach.
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT
        unnest([['truck', truck_id], ['operator', operator_id]]) AS member,
        unnest([['operator', operator_id], ['truck', truck_id]]) AS partner
    FROM ${completed_trips}
    WHERE truck_id IN (SELECT equipment_id FROM truck_roster)
        AND operator_id IN (SELECT operator_id FROM operator_roster)
), reachable (member, truck) AS (
    SELECT member, member[2] FROM links WHERE member[1] = 'truck'
    UNION
    SELECT partner, truck FROM reachable JOIN links USING (member)
)
SELECT
    *,
    count(*) FILTER (member_type = 'truck') OVER (PARTITION BY group_id) AS group_trucks,
    count(*) FILTER (member_type = 'operator') OVER (PARTITION BY group_id) AS group_operators
FROM (
    SELECT member[1] AS member_type, member[2] AS member_id, min(truck) AS group_id
    FROM reachable
    GROUP BY ALL
)
