-- uses: inst
SELECT kind, id, status, due_date AS flow_date, signed_document AS flow_value, unpaid FROM inst
