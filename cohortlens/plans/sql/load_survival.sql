-- Every row of the survival delivery, in table column order.
SELECT patient_id, survival_time, survival_status FROM survival
