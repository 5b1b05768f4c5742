-- uses: real
SELECT id, installment_id, origin_kind, origin_status, flow_date, gross, net, flow_value, realized_net, due_date,
       accrual_date, party_id, party_name, first_category_id, first_category_name, first_cost_center_name
FROM real
