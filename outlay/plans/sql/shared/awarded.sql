-- The published contracts that name their contractor.
WITH published AS ({published})
SELECT * FROM published WHERE contractor <> 'UNKNOWN CONTRACTOR'
