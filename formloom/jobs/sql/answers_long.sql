SELECT tenant_id, award_id, update_date, position, id AS form_id, answer AS form_answer
FROM current_documents JOIN elements USING (load_id)
