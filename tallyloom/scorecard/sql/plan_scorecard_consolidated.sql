-- uses: plan_scorecard
SELECT * FROM plan_scorecard
