-- Both directions of every partnership in licensed, and a loop per firm.
SELECT DISTINCT own.licence AS a, other.licence AS b FROM licensed AS own JOIN licensed AS other USING (contract_id)
