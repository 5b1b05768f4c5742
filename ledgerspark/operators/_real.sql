-- uses: inst, stl
real AS (
  SELECT s.id, s.installment_id, i.kind AS origin_kind, i.status AS origin_status, s.paid_date AS flow_date,
         s.gross, s.net, s.signed_gross AS flow_value,
         CASE WHEN i.kind = 'RECEITA' THEN s.net WHEN i.kind = 'DESPESA' THEN -s.net ELSE 0 END AS realized_net,
         i.due_date, i.accrual_date, i.party_id, i.party_name,
         list_filter(i.categories, lambda x: x.id IS NOT NULL)[1].id AS first_category_id,
         list_filter(i.categories, lambda x: x.name IS NOT NULL)[1].name AS first_category_name,
         list_filter(i.cost_centers, lambda x: x.name IS NOT NULL)[1].name AS first_cost_center_name,
         s.event_type
  FROM stl s LEFT JOIN inst i ON s.installment_id = i.id
)
